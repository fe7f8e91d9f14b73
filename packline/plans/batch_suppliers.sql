-- Suppliers of the origin batches of items built on 2026-01-21.
SELECT DISTINCT i.batch_id, r.supplier_id
FROM (SELECT batch_id, unnest(origins) AS o FROM pallet_items
      WHERE built_at >= TIMESTAMP '2026-01-21' AND built_at < TIMESTAMP '2026-01-22') i
JOIN receptions r ON r.batch_id = i.o.batch_id

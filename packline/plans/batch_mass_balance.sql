-- Kilos of each field batch received, tipped, packed and shipped; missing stages count as 0.
WITH latest AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), parts AS (
  SELECT o.batch_id, o.quantity, gone FROM (
    SELECT unnest(l.origins) AS o, EXISTS (SELECT 1 FROM reservations r WHERE r.pallet_id = l.pallet_id AND r.batch_id = l.batch_id AND r.shipment_no IS NOT NULL) AS gone
    FROM latest l)
), received AS (
  SELECT batch_id, sum(net_kg) AS kg FROM (SELECT DISTINCT ON (reception_line_id) * FROM receptions) GROUP BY batch_id
), dumped AS (
  SELECT batch_id, sum(quantity) FILTER (WHERE started_at IS NOT NULL) AS kg FROM (SELECT DISTINCT ON (queue_id) * FROM dump_queue) GROUP BY batch_id
), packed AS (
  SELECT batch_id, sum(quantity) AS kg, sum(quantity) FILTER (WHERE gone) AS shipped FROM parts GROUP BY batch_id
), ids AS (
  SELECT batch_id FROM received UNION SELECT batch_id FROM dumped UNION SELECT batch_id FROM packed
)
SELECT i.batch_id, coalesce(r.kg, 0) AS received_kg, coalesce(d.kg, 0) AS dumped_kg, coalesce(p.kg, 0) AS packed_kg,
       coalesce(p.shipped, 0) AS shipped_kg, coalesce(p.kg, 0) > coalesce(r.kg, 0) AS overdrawn
FROM ids i LEFT JOIN received r USING (batch_id) LEFT JOIN dumped d USING (batch_id) LEFT JOIN packed p USING (batch_id)

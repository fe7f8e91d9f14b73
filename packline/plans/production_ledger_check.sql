-- Latest packed quantity against production entries per pallet, batch and article; mismatches only.
WITH i AS (
  SELECT pallet_id, batch_id, article_id, quantity AS item_qty FROM pallet_items
  QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id, article_id ORDER BY item_id DESC) = 1
), m AS (
  SELECT pallet_id, batch_id, article_id, sum(quantity) AS ledger_qty
  FROM (SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE doc_type = 5 AND direction = 0 AND pallet_id IS NOT NULL)
  GROUP BY pallet_id, batch_id, article_id
)
SELECT coalesce(i.pallet_id, m.pallet_id) AS pallet_id, coalesce(i.batch_id, m.batch_id) AS batch_id,
       coalesce(i.article_id, m.article_id) AS article_id, i.item_qty, CAST(m.ledger_qty AS DECIMAL(23,3)) AS ledger_qty,
       CAST(m.ledger_qty - i.item_qty AS DECIMAL(24,3)) AS difference
FROM i FULL JOIN m ON i.pallet_id = m.pallet_id AND i.batch_id = m.batch_id AND i.article_id = m.article_id
WHERE i.item_qty IS NULL OR m.ledger_qty IS NULL OR i.item_qty <> m.ledger_qty

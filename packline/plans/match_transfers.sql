-- Manual and relocation moves paired out -> in on equal move, batch, article and quantity.
WITH l AS (
  SELECT * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY move_line_id ORDER BY logged_at) = 1
), s AS (
  SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS quantity, min(moved_at) AS moved_at
  FROM l GROUP BY move_id, batch_id, article_id, pallet_id, direction
), o AS (SELECT * FROM s WHERE direction = 1),
i AS (
  SELECT * FROM s WHERE direction = 0
    AND NOT EXISTS (SELECT 1 FROM pallet_items p WHERE p.pallet_id = s.pallet_id AND p.batch_id = s.batch_id)
)
SELECT o.move_id, o.batch_id, o.article_id, o.pallet_id AS from_pallet_id, i.pallet_id AS to_pallet_id,
       CAST(o.quantity AS DECIMAL(23,3)) AS quantity, o.moved_at
FROM o JOIN i ON i.move_id = o.move_id AND i.batch_id = o.batch_id AND i.article_id = o.article_id
             AND i.quantity = o.quantity AND i.pallet_id <> o.pallet_id

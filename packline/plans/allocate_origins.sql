-- Kilos of each matched transfer split among the origin batches of the source item.
WITH l AS (
  SELECT * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY move_line_id ORDER BY logged_at) = 1
), s AS (
  SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS quantity
  FROM l GROUP BY move_id, batch_id, article_id, pallet_id, direction
), o AS (SELECT * FROM s WHERE direction = 1),
i AS (
  SELECT * FROM s WHERE direction = 0
    AND NOT EXISTS (SELECT 1 FROM pallet_items p WHERE p.pallet_id = s.pallet_id AND p.batch_id = s.batch_id)
), t AS (
  SELECT o.move_id, o.batch_id, o.article_id, o.pallet_id AS from_pallet_id, i.pallet_id AS to_pallet_id, o.quantity
  FROM o JOIN i ON i.move_id = o.move_id AND i.batch_id = o.batch_id AND i.article_id = o.article_id
               AND i.quantity = o.quantity AND i.pallet_id <> o.pallet_id
), src AS (
  SELECT * FROM pallet_items QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id, article_id ORDER BY item_id DESC) = 1
), ts AS (
  SELECT t.*, src.quantity AS item_qty, src.origins FROM t
  JOIN src ON src.pallet_id = t.from_pallet_id AND src.batch_id = t.batch_id AND src.article_id = t.article_id
), parts AS (
  SELECT move_id, batch_id, from_pallet_id, to_pallet_id, quantity, item_qty, o.batch_id AS origin_batch_id, sum(o.quantity) AS oq
  FROM (SELECT *, unnest(origins) AS o FROM ts WHERE len(origins) > 0)
  GROUP BY move_id, batch_id, from_pallet_id, to_pallet_id, article_id, quantity, item_qty, o.batch_id
), shares AS (
  SELECT move_id, batch_id, from_pallet_id, to_pallet_id, origin_batch_id, quantity,
         CAST(CASE WHEN item_qty <> 0 THEN round(CAST(oq AS DECIMAL(38,6)) * 100 / item_qty, 2) END AS DECIMAL(12,2)) AS share_pct
  FROM parts
  UNION ALL
  SELECT move_id, batch_id, from_pallet_id, to_pallet_id, batch_id, quantity, CAST(100 AS DECIMAL(12,2))
  FROM ts WHERE coalesce(len(origins), 0) = 0
)
SELECT move_id, batch_id, from_pallet_id, to_pallet_id, origin_batch_id, share_pct,
       CAST(round(quantity * share_pct / 100, 2) AS DECIMAL(18,2)) AS allocated_kg
FROM shares

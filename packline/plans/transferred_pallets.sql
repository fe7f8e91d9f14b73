-- Pallet rows created by matched transfers, in the packed-row layout: kilos from the receiving side,
-- boxes and weights of the source item scaled by the moved share (rounded half up in thousandths).
WITH l AS (
  SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
), s AS (
  SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS quantity, min(moved_at) AS moved_at
  FROM l GROUP BY ALL
), o AS (SELECT * FROM s WHERE direction = 1),
i AS (
  SELECT * FROM s WHERE direction = 0
    AND NOT EXISTS (SELECT 1 FROM pallet_items p WHERE p.pallet_id = s.pallet_id AND p.batch_id = s.batch_id)
), pairs AS (
  SELECT o.batch_id, o.article_id, o.pallet_id AS from_pallet_id, i.pallet_id AS to_pallet_id, o.quantity, o.moved_at
  FROM o JOIN i ON i.move_id = o.move_id AND i.batch_id = o.batch_id AND i.article_id = o.article_id
               AND i.quantity = o.quantity AND i.pallet_id <> o.pallet_id
), moved AS (
  SELECT to_pallet_id AS pallet_id, batch_id, article_id, from_pallet_id AS source_pallet_id,
         sum(quantity) AS quantity, min(moved_at) AS moved_at
  FROM pairs GROUP BY ALL
), latest AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), bases AS (
  SELECT i.pallet_id, min(i.article_id) AS base_article_id
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 0
  WHERE i.quantity > 0 GROUP BY i.pallet_id
), serials AS (
  SELECT pallet_id, min(serial) AS serial FROM pallet_items GROUP BY pallet_id
), x AS (
  SELECT m.*, src.item_id, src.line_code, src.palletizer, src.built_at, src.origins,
         CAST(src.quantity * 1000 AS HUGEINT) AS sq, CAST(m.quantity * 1000 AS HUGEINT) AS mq,
         CAST(src.boxes * 1000 AS HUGEINT) AS sb, CAST(src.net_kg * 1000 AS HUGEINT) AS sn,
         CAST(src.gross_kg * 1000 AS HUGEINT) AS sg, b.base_article_id
  FROM moved m
  LEFT JOIN latest src ON src.pallet_id = m.source_pallet_id AND src.batch_id = m.batch_id AND src.article_id = m.article_id
  LEFT JOIN bases b ON b.pallet_id = m.source_pallet_id
)
SELECT x.pallet_id, x.batch_id, x.article_id, x.source_pallet_id, 'TRASPASO' AS origin_kind, x.item_id, se.serial,
       x.line_code,
       CASE WHEN lower(x.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(x.line_code) LIKE '%p2%' THEN 'P2'
            WHEN lower(x.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
       x.palletizer, x.built_at, x.moved_at,
       CAST(CASE WHEN x.sq <> 0 THEN sign(x.sb * x.mq) * ((2 * abs(x.sb * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(13,0)) * CAST(0.001 AS DECIMAL(4,3)) AS boxes,
       CAST(x.quantity AS DECIMAL(13,3)) AS quantity,
       CAST(CASE WHEN x.sq <> 0 THEN sign(x.sn * x.mq) * ((2 * abs(x.sn * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(12,0)) * CAST(0.001 AS DECIMAL(4,3)) AS net_kg,
       CAST(CASE WHEN x.sq <> 0 THEN sign(x.sg * x.mq) * ((2 * abs(x.sg * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(12,0)) * CAST(0.001 AS DECIMAL(4,3)) AS gross_kg,
       CAST(coalesce(len(x.origins), 0) AS INTEGER) AS origin_batches, x.base_article_id
FROM x LEFT JOIN serials se ON se.pallet_id = x.pallet_id

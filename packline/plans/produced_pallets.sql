-- Latest product row per pallet, batch and article, built on 2026-01-21.
WITH latest AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), base AS (
  SELECT i.pallet_id, min(i.article_id) AS base_article_id
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id
  WHERE a.article_type = 0 AND i.quantity > 0 GROUP BY i.pallet_id
)
SELECT l.pallet_id, l.batch_id, l.article_id, l.item_id, l.serial, l.line_code,
       CASE WHEN lower(l.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(l.line_code) LIKE '%p2%' THEN 'P2'
            WHEN lower(l.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
       l.built_at, l.boxes, l.quantity, CAST(coalesce(len(l.origins), 0) AS INTEGER) AS origin_batches, b.base_article_id
FROM latest l LEFT JOIN base b ON b.pallet_id = l.pallet_id
WHERE l.built_at >= TIMESTAMP '2026-01-21' AND l.built_at < TIMESTAMP '2026-01-22'

-- Reserved product of crop '2' packed on process day 2026-01-21, with plant, family and field-lot lists.
WITH crop AS (
  SELECT a.article_id FROM articles a
  JOIN families f ON f.family_id = a.family_id
  JOIN families p ON p.family_id = f.parent_id
  JOIN families g ON g.family_id = p.parent_id
  WHERE g.code = '2'
), pairs AS (
  SELECT DISTINCT batch_id, o.batch_id AS origin_batch_id
  FROM (SELECT batch_id, unnest(origins) AS o FROM pallet_items)
), labels AS (
  SELECT p.batch_id,
         string_agg(DISTINCT pl.lot_code, ';' ORDER BY pl.lot_code) AS lot_codes,
         string_agg(DISTINCT pl.variety, ';' ORDER BY pl.variety) AS varieties
  FROM pairs p JOIN batches b ON b.batch_id = p.origin_batch_id JOIN plots pl ON pl.plot_id = b.plot_id
  GROUP BY p.batch_id
), x AS (
  SELECT i.item_id, i.pallet_id, i.batch_id,
         CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END AS process_day,
         CASE WHEN lower(i.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(i.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(i.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         f.name AS family_name, i.quantity AS kilos, i.boxes
  FROM pallet_items i
  JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  LEFT JOIN families f ON f.family_id = a.family_id
  WHERE i.article_id IN (SELECT article_id FROM crop)
    AND i.item_id IN (SELECT item_id FROM reservations WHERE kind = 1)
)
SELECT x.item_id, x.pallet_id, x.batch_id, x.process_day, x.plant, x.family_name,
       l.lot_codes, l.varieties, x.kilos, x.boxes
FROM x LEFT JOIN labels l ON l.batch_id = x.batch_id
WHERE x.process_day = DATE '2026-01-21'

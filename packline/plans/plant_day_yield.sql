-- Kilos packed (latest product rows, by process day) against kilos tipped, per plant and day.
WITH d AS (
  SELECT CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CAST(started_at AS DATE) AS day, sum(quantity) AS dumped_kg
  FROM (SELECT DISTINCT * FROM dump_queue WHERE started_at IS NOT NULL) GROUP BY plant, day
), latest AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), p AS (
  SELECT CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CASE WHEN CAST(built_at AS TIME) < TIME '06:00:00' THEN CAST(built_at AS DATE) - 1 ELSE CAST(built_at AS DATE) END AS day,
         sum(quantity) AS packed_kg
  FROM latest GROUP BY plant, day
)
SELECT coalesce(d.plant, p.plant) AS plant, coalesce(d.day, p.day) AS day,
       CAST(d.dumped_kg AS DECIMAL(23,3)) AS dumped_kg, CAST(p.packed_kg AS DECIMAL(23,3)) AS packed_kg,
       CAST(CASE WHEN d.dumped_kg > 0 THEN round(p.packed_kg * 100 / d.dumped_kg, 2) END AS DECIMAL(12,2)) AS yield_pct
FROM d FULL JOIN p ON d.plant IS NOT DISTINCT FROM p.plant AND d.day = p.day

-- Pallets and kilos built per palletizer, plant and process day from the latest product items.
WITH prod AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
), latest AS (
  SELECT * FROM prod QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id, article_id ORDER BY item_id DESC) = 1
), x AS (
  SELECT palletizer,
         CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CASE WHEN CAST(built_at AS TIME) < TIME '06:00:00' THEN CAST(built_at AS DATE) - 1 ELSE CAST(built_at AS DATE) END AS process_day,
         pallet_id, quantity, boxes, built_at
  FROM latest
)
SELECT palletizer, plant, process_day,
       count(DISTINCT pallet_id) AS pallets,
       CAST(sum(quantity) AS DECIMAL(23,3)) AS kilos,
       CAST(sum(boxes) AS DECIMAL(23,3)) AS boxes,
       min(built_at) AS first_at, max(built_at) AS last_at,
       count(DISTINCT date_trunc('hour', built_at)) AS active_hours,
       -- rounded half up in thousandths with integer arithmetic, so halves are exact
       CAST((2 * CAST(sum(quantity) * 1000 AS BIGINT) + count(DISTINCT date_trunc('hour', built_at)))
            // (2 * count(DISTINCT date_trunc('hour', built_at))) AS DECIMAL(23,0)) * CAST(0.001 AS DECIMAL(4,3)) AS kg_per_active_hour
FROM x GROUP BY ALL

-- Reserved product packed per clock hour by plant, family and process day 2026-01-21.
WITH x AS (
  SELECT CASE WHEN lower(i.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(i.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(i.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END AS process_day,
         f.name AS family_name, date_trunc('hour', i.built_at) AS hour, i.quantity, i.boxes, i.built_at
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  LEFT JOIN families f ON f.family_id = a.family_id
  WHERE i.item_id IN (SELECT item_id FROM reservations WHERE kind = 1)
), g AS (
  SELECT plant, process_day, family_name, hour, sum(quantity) AS kg, sum(boxes) AS bx, min(built_at) AS t0, max(built_at) AS t1
  FROM x WHERE process_day = DATE '2026-01-21' GROUP BY plant, process_day, family_name, hour
), pd AS (
  SELECT plant, process_day, sum(kg) AS tot, count(DISTINCT hour) AS n FROM g WHERE plant IS NOT NULL GROUP BY plant, process_day
)
SELECT g.plant, g.process_day, g.family_name, g.hour,
       CAST(round(g.kg, 0) AS DECIMAL(18,0)) AS kilos, CAST(round(g.bx, 0) AS DECIMAL(18,0)) AS boxes,
       CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
       CAST(round(avg(round(g.kg, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS DECIMAL(18,0)) AS kg_hour,
       CAST(round(pd.tot / pd.n, 0) AS DECIMAL(18,0)) AS rate_kg
FROM g LEFT JOIN pd ON pd.plant = g.plant AND pd.process_day = g.process_day

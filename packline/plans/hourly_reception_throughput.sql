-- Fruit received per clock hour by plant, lot and variety (whole day 2026-01-21).
WITH wh AS (
  SELECT warehouse_id, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id
), r AS (
  SELECT DISTINCT * FROM receptions
  WHERE doc_date >= TIMESTAMP '2026-01-21' AND doc_date < TIMESTAMP '2026-01-22'
), x AS (
  SELECT CASE WHEN lower(w.warehouse_name) LIKE '%p2%' THEN 'P2'
              WHEN lower(w.warehouse_name) LIKE '%p1%' THEN 'P1'
              WHEN lower(w.warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant,
         CAST(r.doc_date AS DATE) AS day, p.lot_code, p.variety,
         date_trunc('hour', r.created_at) AS hour, r.net_kg, r.boxes, r.created_at
  FROM r LEFT JOIN wh w ON w.warehouse_id = r.warehouse_id
         LEFT JOIN plots p ON p.plot_id = r.plot_id
), g AS (
  SELECT plant, day, lot_code, variety, hour, sum(net_kg) AS kg, sum(boxes) AS bx,
         min(created_at) AS t0, max(created_at) AS t1
  FROM x GROUP BY plant, day, lot_code, variety, hour
), pd AS (
  SELECT plant, day, sum(kg) AS tot, count(DISTINCT hour) AS n
  FROM g WHERE plant IS NOT NULL GROUP BY plant, day
)
SELECT g.plant, g.day, g.lot_code, g.variety, g.hour,
       CAST(round(g.kg, 0) AS DECIMAL(18,0)) AS kilos,
       CAST(round(g.bx, 0) AS DECIMAL(18,0)) AS boxes,
       CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
       CAST(round(avg(round(g.kg, 0)) OVER (PARTITION BY g.day, g.hour), 0) AS DECIMAL(18,0)) AS kg_hour,
       CAST(round(pd.tot / pd.n, 0) AS DECIMAL(18,0)) AS rate_kg
FROM g LEFT JOIN pd ON pd.plant = g.plant AND pd.day = g.day

-- Kilos tipped per clock hour by plant, lot and product on 2026-01-21.
WITH x AS (
  SELECT CASE WHEN lower(d.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(d.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(d.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CAST(d.started_at AS DATE) AS day, p.lot_code, a.name AS product_name,
         date_trunc('hour', d.started_at) AS hour, d.quantity, d.boxes, d.started_at, d.ended_at
  FROM (SELECT DISTINCT * FROM dump_queue
        WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
          AND started_at <> date_trunc('day', started_at)) d
  LEFT JOIN batches b ON b.batch_id = d.batch_id
  LEFT JOIN plots p ON p.plot_id = b.plot_id
  LEFT JOIN articles a ON a.article_id = b.article_id
), g AS (
  SELECT plant, day, lot_code, product_name, hour, sum(quantity) AS kg, sum(boxes) AS bx,
         min(started_at) AS t0, max(ended_at) AS t1
  FROM x GROUP BY plant, day, lot_code, product_name, hour
), pd AS (
  SELECT plant, day, sum(kg) AS tot, count(DISTINCT hour) AS n FROM g WHERE plant IS NOT NULL GROUP BY plant, day
)
SELECT g.plant, g.day, g.lot_code, g.product_name, g.hour,
       CAST(round(g.kg, 0) AS DECIMAL(18,0)) AS kilos, CAST(round(g.bx, 0) AS DECIMAL(18,0)) AS boxes,
       CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
       CAST(round(avg(round(g.kg, 0)) OVER (PARTITION BY g.day, g.hour), 0) AS DECIMAL(18,0)) AS kg_hour,
       CAST(CASE WHEN g.plant IS NULL THEN 0 ELSE round(pd.tot / pd.n, 0) END AS DECIMAL(18,0)) AS rate_kg
FROM g LEFT JOIN pd ON pd.plant = g.plant AND pd.day = g.day

-- Daily kilos and boxes per plant for reception, dumping and packing on 2026-01-21.
WITH wh AS (SELECT warehouse_id, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id),
rec AS (
  SELECT CASE WHEN lower(w.warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(w.warehouse_name) LIKE '%p1%' THEN 'P1'
              WHEN lower(w.warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant, r.*
  FROM (SELECT DISTINCT * FROM receptions WHERE doc_date >= TIMESTAMP '2026-01-21' AND doc_date < TIMESTAMP '2026-01-22') r
  LEFT JOIN wh w ON w.warehouse_id = r.warehouse_id
), dmp AS (
  SELECT CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant, *
  FROM (SELECT DISTINCT * FROM dump_queue WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
          AND started_at <> date_trunc('day', started_at))
), pk AS (
  SELECT CASE WHEN lower(i.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(i.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(i.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END AS day,
         i.quantity, i.built_at
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  WHERE i.item_id IN (SELECT item_id FROM reservations WHERE kind = 1)
)
SELECT 'RECEPCION' AS stage, plant, CAST(doc_date AS DATE) AS day,
       CAST(round(sum(net_kg), 0) AS DECIMAL(18,0)) AS kilos, CAST(round(sum(boxes), 0) AS DECIMAL(18,0)) AS boxes,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM rec GROUP BY plant, day
UNION ALL
SELECT 'VOLCADO', plant, CAST(started_at AS DATE) AS day, CAST(round(sum(quantity), 0) AS DECIMAL(18,0)),
       CAST(round(sum(boxes), 0) AS DECIMAL(18,0)), min(started_at), max(ended_at)
FROM dmp GROUP BY plant, day
UNION ALL
SELECT 'CONFECCION', plant, day, CAST(round(sum(quantity), 0) AS DECIMAL(18,0)),
       CAST(round(CAST(sum(quantity) AS DECIMAL(38,10)) / 8.2, 0) AS DECIMAL(18,0)), min(built_at), max(built_at)
FROM pk WHERE day = DATE '2026-01-21' GROUP BY plant, day

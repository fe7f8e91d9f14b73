-- First and last activity per stage, plant and day on 2026-01-21.
WITH wh AS (SELECT warehouse_id, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id)
SELECT 'RECEPCION' AS stage,
       CASE WHEN lower(w.warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(w.warehouse_name) LIKE '%p1%' THEN 'P1'
            WHEN lower(w.warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant,
       CAST(r.doc_date AS DATE) AS day, min(r.created_at) AS first_at, max(r.created_at) AS last_at
FROM receptions r LEFT JOIN wh w ON w.warehouse_id = r.warehouse_id
WHERE r.doc_date >= TIMESTAMP '2026-01-21' AND r.doc_date < TIMESTAMP '2026-01-22'
GROUP BY plant, day
UNION ALL
SELECT 'VOLCADO',
       CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
            WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant,
       CAST(started_at AS DATE) AS day, min(started_at), max(ended_at)
FROM dump_queue WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
GROUP BY plant, day
UNION ALL
SELECT 'CONFECCION', plant, day, min(built_at), max(built_at)
FROM (SELECT CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
                  WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant,
             CASE WHEN CAST(built_at AS TIME) < TIME '06:00:00' THEN CAST(built_at AS DATE) - 1 ELSE CAST(built_at AS DATE) END AS day,
             built_at
      FROM pallet_items)
WHERE day = DATE '2026-01-21'
GROUP BY plant, day

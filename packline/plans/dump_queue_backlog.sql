-- Pallets waiting at each day's end per plant, and mean wait of pallets started that day.
WITH d AS (
  SELECT CASE WHEN lower(line_code) LIKE '%p1%' THEN 'P1' WHEN lower(line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(line_code) LIKE '%p3%' THEN 'P3' END AS plant, queued_at, started_at
  FROM (SELECT DISTINCT * FROM dump_queue)
), days AS (
  SELECT CAST(unnest(generate_series(min(queued_at)::DATE, max(queued_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM d
), plants AS (SELECT DISTINCT plant FROM d),
w AS (
  SELECT p.plant, days.day,
         (SELECT count(*) FROM d WHERE d.plant IS NOT DISTINCT FROM p.plant
            AND d.queued_at < days.day + INTERVAL 1 DAY
            AND (d.started_at IS NULL OR d.started_at >= days.day + INTERVAL 1 DAY)) AS waiting
  FROM plants p, days
), s AS (
  SELECT plant, CAST(started_at AS DATE) AS day, count(*) AS started,
         round(avg((epoch_us(started_at) - epoch_us(queued_at)) / 60000000.0), 2) AS mean_wait_minutes
  FROM d WHERE started_at IS NOT NULL GROUP BY plant, day
  HAVING CAST(started_at AS DATE) BETWEEN (SELECT min(day) FROM days) AND (SELECT max(day) FROM days)
)
SELECT coalesce(w.plant, s.plant) AS plant, coalesce(w.day, s.day) AS day,
       CAST(coalesce(w.waiting, 0) AS BIGINT) AS waiting, CAST(coalesce(s.started, 0) AS BIGINT) AS started,
       s.mean_wait_minutes
FROM w FULL JOIN s ON w.plant IS NOT DISTINCT FROM s.plant AND w.day = s.day
WHERE coalesce(w.waiting, 0) > 0 OR coalesce(s.started, 0) > 0

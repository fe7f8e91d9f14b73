-- Kilos and crates tipped per batch, pallet and day on 2026-01-21.
SELECT batch_id, pallet_id, CAST(started_at AS DATE) AS day,
       CAST(sum(quantity) AS DECIMAL(23,3)) AS kilos, CAST(sum(boxes) AS BIGINT) AS boxes,
       count(DISTINCT entry_id) AS entries, count(DISTINCT queue_id) AS queues
FROM (SELECT DISTINCT * FROM dump_queue
      WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
        AND started_at <> date_trunc('day', started_at)) d
GROUP BY batch_id, pallet_id, day

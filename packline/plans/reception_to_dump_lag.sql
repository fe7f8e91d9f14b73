-- Hours between first weighing and first tipping of each received pallet.
WITH w AS (SELECT pallet_id, min(created_at) AS weighed_at FROM receptions WHERE pallet_id IS NOT NULL GROUP BY pallet_id),
d AS (SELECT pallet_id, min(started_at) AS dumped_at FROM dump_queue
      WHERE pallet_id IS NOT NULL AND started_at IS NOT NULL GROUP BY pallet_id)
SELECT w.pallet_id, w.weighed_at, d.dumped_at,
       (epoch_us(d.dumped_at) - epoch_us(w.weighed_at)) / 3600000000.0 AS lag_hours
FROM w LEFT JOIN d ON d.pallet_id = w.pallet_id

WITH lines AS (
    SELECT DISTINCT ON (move_line_id) *, CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END AS signed
    FROM stock_moves WHERE pallet_id IS NOT NULL
), days AS (
    SELECT CAST(d AS DATE) AS snapshot_day
    FROM generate_series((SELECT min(moved_at)::DATE::TIMESTAMP FROM stock_moves), (SELECT max(moved_at)::DATE::TIMESTAMP + INTERVAL 6 DAY FROM stock_moves), INTERVAL 1 DAY) g(d)
    WHERE dayofweek(d) = 0
)
SELECT snapshot_day, pallet_id, batch_id, article_id, CAST(sum(signed) AS DECIMAL(23, 3)) AS on_hand,
       arg_max({'w': warehouse_id, 'l': location_id}, {'at': moved_at, 'id': move_line_id}).w AS warehouse_id,
       arg_max({'w': warehouse_id, 'l': location_id}, {'at': moved_at, 'id': move_line_id}).l AS location_id
FROM days JOIN lines ON moved_at < snapshot_day + INTERVAL 1 DAY
GROUP BY snapshot_day, pallet_id, batch_id, article_id
HAVING sum(signed) > 0

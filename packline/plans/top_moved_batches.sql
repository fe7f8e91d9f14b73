-- The ten batches with the most distinct movement lines.
WITH c AS (SELECT batch_id, count(DISTINCT move_line_id) AS lines FROM stock_moves GROUP BY batch_id),
t AS (SELECT count(DISTINCT move_line_id) AS total FROM stock_moves)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, batch_id) AS INTEGER) AS rank, batch_id, lines,
       CAST(lines AS DOUBLE) / (SELECT total FROM t) AS share
FROM c ORDER BY lines DESC, batch_id LIMIT 10

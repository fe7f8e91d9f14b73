-- Closing stock per warehouse and article for every day from its first line to the last ledger day.
WITH l AS (SELECT DISTINCT ON (move_line_id) * FROM stock_moves),
net AS (
  SELECT warehouse_id, article_id, CAST(moved_at AS DATE) AS day,
         sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) AS n
  FROM l GROUP BY warehouse_id, article_id, day
), k AS (SELECT warehouse_id, article_id, min(day) AS d0 FROM net GROUP BY warehouse_id, article_id),
days AS (SELECT CAST(unnest(generate_series(min(moved_at)::DATE, max(moved_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT k.warehouse_id, k.article_id, days.day,
       CAST(sum(coalesce(net.n, 0)) OVER (PARTITION BY k.warehouse_id, k.article_id ORDER BY days.day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,3)) AS closing
FROM k JOIN days ON days.day >= k.d0
LEFT JOIN net ON net.warehouse_id = k.warehouse_id AND net.article_id = k.article_id AND net.day = days.day

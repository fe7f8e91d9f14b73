-- Movement history per pallet, batch and article with running balance.
WITH l AS (SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE pallet_id IS NOT NULL)
SELECT move_line_id, pallet_id, batch_id, article_id, moved_at,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       CAST(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END AS DECIMAL(14,3)) AS signed_qty,
       CAST(sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,3)) AS balance,
       warehouse_id, lag(warehouse_id) OVER w AS prev_warehouse_id
FROM l WINDOW w AS (PARTITION BY pallet_id, batch_id, article_id ORDER BY moved_at, move_line_id)

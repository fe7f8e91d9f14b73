-- Build-date window (+-3 days) of pallets holding EMP/ boxes in the packing warehouses.
WITH held AS (
  SELECT m.pallet_id, sum(CASE m.direction WHEN 0 THEN m.quantity WHEN 1 THEN -m.quantity ELSE 0 END) AS bx
  FROM (SELECT DISTINCT ON (move_line_id) * FROM stock_moves
        WHERE warehouse_id IN (76, 77, 78, 79, 82, 83) AND pallet_id IS NOT NULL) m
  JOIN articles a ON a.article_id = m.article_id AND a.article_type = 1 AND upper(a.name) LIKE 'EMP/%'
  GROUP BY m.pallet_id HAVING bx > 0
), built AS (SELECT pallet_id, min(built_at) AS b FROM pallet_items GROUP BY pallet_id),
p AS (SELECT held.pallet_id, built.b FROM held JOIN built ON built.pallet_id = held.pallet_id WHERE built.b > TIMESTAMP '2025-10-01')
SELECT CAST(min(b)::DATE - 3 AS DATE) AS window_start, CAST(max(b)::DATE + 3 AS DATE) AS window_end, count(*) AS pallets FROM p

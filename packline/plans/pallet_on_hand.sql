-- Positive balance per pallet, batch and article, located by its latest line.
WITH l AS (SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE pallet_id IS NOT NULL)
SELECT pallet_id, batch_id, article_id,
       CAST(sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) AS DECIMAL(23,3)) AS on_hand,
       arg_max({'v': warehouse_id}, (moved_at, move_line_id)).v AS warehouse_id,
       arg_max({'v': location_id}, (moved_at, move_line_id)).v AS location_id
FROM l GROUP BY pallet_id, batch_id, article_id
HAVING sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) > 0

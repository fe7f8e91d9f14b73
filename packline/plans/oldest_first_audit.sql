WITH lines AS (
    SELECT DISTINCT ON (move_line_id) m.*, CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END AS signed
    FROM stock_moves m JOIN articles a ON a.article_id = m.article_id AND a.article_type = 2
    WHERE pallet_id IS NOT NULL
), entered AS (
    SELECT pallet_id, batch_id, article_id, CAST(min(moved_at) FILTER (direction = 0) AS DATE) AS entry_day FROM lines GROUP BY ALL
), dispatches AS (
    SELECT l.move_line_id, l.pallet_id, l.batch_id, l.article_id, l.warehouse_id, l.moved_at, e.entry_day
    FROM lines l JOIN entered e USING (pallet_id, batch_id, article_id) WHERE doc_type = 9 AND direction = 1
), states AS (
    SELECT d.move_line_id, o.pallet_id, o.entry_day, sum(l.signed) AS stock, arg_max({'w': l.warehouse_id}, {'at': l.moved_at, 'id': l.move_line_id}).w AS place, any_value(d.warehouse_id) AS warehouse_id
    FROM dispatches d
    JOIN entered o ON o.article_id = d.article_id AND o.pallet_id != d.pallet_id AND o.entry_day < d.entry_day
    JOIN lines l ON l.pallet_id = o.pallet_id AND l.batch_id = o.batch_id AND l.article_id = o.article_id AND l.moved_at <= d.moved_at
    GROUP BY d.move_line_id, o.pallet_id, o.batch_id, o.entry_day
), behind AS (
    SELECT move_line_id, count(DISTINCT pallet_id) AS older_pallets, min(entry_day) AS oldest_day
    FROM states WHERE stock > 0 AND place = warehouse_id GROUP BY move_line_id
)
SELECT d.*, coalesce(older_pallets, 0) AS older_pallets, oldest_day,
       CAST(CASE WHEN entry_day IS NOT NULL THEN coalesce(entry_day - oldest_day, 0) END AS INTEGER) AS days_skipped
FROM dispatches d LEFT JOIN behind USING (move_line_id)

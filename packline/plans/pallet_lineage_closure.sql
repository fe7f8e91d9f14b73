-- Every earlier pallet each pallet descends from (rework lists and matched transfers), with the fewest steps.
WITH RECURSIVE serials AS (
  SELECT DISTINCT pallet_id, trim(serial) AS serial FROM pallet_items
), rework AS (
  SELECT DISTINCT s.pallet_id AS a, r.pallet_id AS b
  FROM (SELECT DISTINCT pallet_id, trim(unnest(rework_serials)) AS serial FROM pallet_items) r
  JOIN serials s ON s.serial = r.serial
), lines AS (
  SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
), sums AS (
  SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS q FROM lines GROUP BY ALL
), moved AS (
  SELECT DISTINCT o.pallet_id AS a, i.pallet_id AS b
  FROM sums o JOIN sums i ON o.move_id = i.move_id AND o.batch_id = i.batch_id AND o.article_id = i.article_id AND o.q = i.q
  WHERE o.direction = 1 AND i.direction = 0 AND o.pallet_id <> i.pallet_id
), edges AS (
  SELECT a, b FROM rework WHERE a <> b UNION SELECT a, b FROM moved
), walk(a, b, hops) AS (
  SELECT a, b, 1 FROM edges
  UNION
  SELECT w.a, e.b, w.hops + 1 FROM walk w JOIN edges e ON e.a = w.b
  WHERE w.hops < (SELECT count(*) FROM edges)
)
SELECT b AS pallet_id, a AS ancestor_pallet_id, CAST(min(hops) AS INTEGER) AS hops
FROM walk WHERE a <> b GROUP BY a, b

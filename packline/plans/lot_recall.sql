-- Recall of estate 'F01': pallets packed with its field batches, and every pallet reached from them
-- through rework and matched transfers, with the fewest steps, sale orders and shipped flag.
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
), field AS (
  SELECT b.batch_id FROM batches b JOIN plots p ON p.plot_id = b.plot_id WHERE p.estate_code = 'F01'
), direct AS (
  SELECT DISTINCT pallet_id FROM (SELECT pallet_id, unnest(origins) AS o FROM pallet_items)
  WHERE o.batch_id IN (SELECT batch_id FROM field)
), walk(n, hops) AS (
  SELECT pallet_id, 0 FROM direct
  UNION
  SELECT e.b, w.hops + 1 FROM walk w JOIN edges e ON e.a = w.n
  WHERE w.hops < (SELECT count(*) FROM edges)
), reached AS (
  SELECT n AS pallet_id, min(hops) AS hops FROM walk GROUP BY n
), per_pallet AS (
  SELECT r.pallet_id,
         nullif(array_to_string(list_sort(list_distinct(list(l.order_id) FILTER (WHERE r.kind = 1))), ','), '') AS orders,
         bool_or(r.shipment_no IS NOT NULL) AS shipped
  FROM reservations r LEFT JOIN order_lines l ON l.order_line_id = r.order_line_id
  GROUP BY r.pallet_id
)
SELECT x.pallet_id, CAST(x.hops AS INTEGER) AS hops, p.orders, coalesce(p.shipped, false) AS shipped
FROM reached x LEFT JOIN per_pallet p ON p.pallet_id = x.pallet_id

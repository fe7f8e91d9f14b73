-- Article lines, pallets reserved and shipped, and boxes reserved per order.
WITH s AS (
  SELECT r.*, ol.order_id FROM reservations r JOIN order_lines ol ON ol.order_line_id = r.order_line_id WHERE r.kind = 1
), p AS (
  SELECT order_id, count(DISTINCT pallet_id) AS rp, count(DISTINCT CASE WHEN shipment_no IS NOT NULL THEN pallet_id END) AS sp
  FROM s GROUP BY order_id
), b AS (
  SELECT x.order_id, sum(i.boxes) AS bx FROM (SELECT DISTINCT order_id, item_id FROM s) x
  JOIN pallet_items i ON i.item_id = x.item_id GROUP BY x.order_id
), l AS (
  SELECT order_id, count(*) FILTER (WHERE upper(trim(line_kind)) = 'ARTICULO') AS article_lines FROM order_lines GROUP BY order_id
)
SELECT l.order_id, l.article_lines, coalesce(p.rp, 0) AS reserved_pallets, coalesce(p.sp, 0) AS shipped_pallets,
       CAST(coalesce(b.bx, 0) AS DECIMAL(23,3)) AS reserved_boxes,
       CASE WHEN coalesce(p.rp, 0) = 0 THEN 'SIN RESERVA' WHEN p.sp = p.rp THEN 'DESPACHADO' ELSE 'PARCIAL' END AS status
FROM l LEFT JOIN p ON p.order_id = l.order_id LEFT JOIN b ON b.order_id = l.order_id

-- Pallets and boxes reserved per sales order with pallet and container equivalents (20 pallets a container).
WITH sold AS (
  SELECT DISTINCT order_line_id, item_id, pallet_id FROM reservations WHERE kind = 1
), per_item AS (
  SELECT l.order_id, s.pallet_id, i.boxes,
         CASE WHEN l.boxes_per_pallet <> 0 THEN CAST(i.boxes AS DOUBLE) / l.boxes_per_pallet END AS eq
  FROM sold s JOIN order_lines l ON l.order_line_id = s.order_line_id
  LEFT JOIN pallet_items i ON i.item_id = s.item_id
), per_order AS (
  SELECT order_id, count(DISTINCT pallet_id) AS reserved_pallets,
         CAST(sum(boxes) AS DECIMAL(23,3)) AS reserved_boxes, sum(eq) AS pallet_equivalents
  FROM per_item GROUP BY order_id
), attrs AS (
  SELECT order_id, min(container_no) AS container_no, min(container_status) AS container_status FROM order_lines GROUP BY order_id
)
SELECT p.order_id, a.container_no, a.container_status, p.reserved_pallets, p.reserved_boxes,
       p.pallet_equivalents,
       p.pallet_equivalents / 20 AS container_equivalents,
       CAST(ceil(p.pallet_equivalents / 20) AS INTEGER) AS containers_needed
FROM per_order p LEFT JOIN attrs a ON a.order_id = p.order_id

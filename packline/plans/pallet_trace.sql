-- Trace of the pallet with the smallest pallet_id: origin batches, lots, suppliers and orders.
WITH sel AS (SELECT upper(trim(arg_min(serial, pallet_id))) AS s FROM pallet_items),
items AS (SELECT * FROM pallet_items WHERE upper(trim(serial)) = (SELECT s FROM sel) AND origins IS NOT NULL),
pairs AS (
  SELECT batch_id, o.batch_id AS origin_batch_id, sum(o.quantity) AS origin_kg
  FROM (SELECT batch_id, unnest(origins) AS o FROM items) GROUP BY batch_id, o.batch_id
  UNION ALL
  SELECT DISTINCT batch_id, batch_id, CAST(NULL AS DECIMAL(23,3)) FROM items WHERE len(origins) = 0
), p2 AS (SELECT batch_id, origin_batch_id, sum(origin_kg) AS origin_kg FROM pairs GROUP BY batch_id, origin_batch_id),
ords AS (
  SELECT r.batch_id, min(ol.order_id) AS order_id, min(r.shipment_no) AS shipment_no
  FROM reservations r LEFT JOIN order_lines ol ON ol.order_line_id = r.order_line_id
  WHERE r.pallet_id IN (SELECT pallet_id FROM items) GROUP BY r.batch_id
)
SELECT p2.batch_id, p2.origin_batch_id, CAST(p2.origin_kg AS DECIMAL(23,3)) AS origin_kg, pl.lot_code, pl.variety,
       (SELECT min(supplier_id) FROM receptions r WHERE r.batch_id = p2.origin_batch_id) AS supplier_id,
       ords.order_id, ords.shipment_no
FROM p2 LEFT JOIN batches b ON b.batch_id = p2.origin_batch_id
LEFT JOIN plots pl ON pl.plot_id = b.plot_id
LEFT JOIN ords ON ords.batch_id = p2.batch_id

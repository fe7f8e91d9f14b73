-- Shipped pallets and batches per delivery note and order line.
SELECT r.batch_id, r.pallet_id, r.shipment_no, r.order_line_id, max(r.shipped_at) AS shipped_at,
       ol.customer_name, ol.ship_address
FROM reservations r JOIN order_lines ol ON ol.order_line_id = r.order_line_id
WHERE r.shipment_no IS NOT NULL
GROUP BY r.batch_id, r.pallet_id, r.shipment_no, r.order_line_id, ol.customer_name, ol.ship_address

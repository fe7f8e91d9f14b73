-- Order lines after moving order 16 to warehouse 74.
SELECT order_line_id, order_id, order_series, order_no, order_date, ship_date, delivery_date, customer_id, customer_name,
       ship_address, country,
       CASE WHEN order_id = 16 THEN 74 ELSE order_warehouse_id END AS order_warehouse_id,
       line_no, line_kind, pack_spec_code, pack_spec_name, boxes_per_pallet,
       CASE WHEN order_id = 16 AND upper(trim(line_kind)) = 'ARTICULO' THEN 74 ELSE line_warehouse_id END AS line_warehouse_id,
       container_no, container_status, port, exit_plant, external_code
FROM order_lines

-- Smallest non-null shipping attribute per order.
SELECT order_id, min(external_code) AS external_code, min(exit_plant) AS exit_plant, min(container_no) AS container_no,
       min(container_status) AS container_status, min(port) AS port
FROM order_lines GROUP BY order_id

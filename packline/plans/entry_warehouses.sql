-- Warehouses where each pallet and batch entered by production (5) or reception (2).
WITH wh AS (SELECT warehouse_id, min(warehouse_code) AS warehouse_code, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id)
SELECT m.pallet_id, m.batch_id, m.warehouse_id, wh.warehouse_code, wh.warehouse_name,
       CASE WHEN bool_or(m.doc_type = 5) THEN 'PRODUCCION' ELSE 'RECEPCION' END AS entry_kind
FROM stock_moves m LEFT JOIN wh ON wh.warehouse_id = m.warehouse_id
WHERE m.direction = 0 AND m.doc_type IN (2, 5) AND m.pallet_id IS NOT NULL
GROUP BY m.pallet_id, m.batch_id, m.warehouse_id, wh.warehouse_code, wh.warehouse_name

-- Field pallets of crop '2' tipped on 2026-01-21 (not at midnight), with received weight.
WITH crop AS (
  SELECT a.article_id, a.name, g.code AS crop_code
  FROM articles a LEFT JOIN families f ON f.family_id = a.family_id
  LEFT JOIN families p ON p.family_id = f.parent_id LEFT JOIN families g ON g.family_id = p.parent_id
), rec AS (
  SELECT batch_id, pallet_id, sum(net_kg) AS received_kg FROM (SELECT DISTINCT * FROM receptions) GROUP BY batch_id, pallet_id
), d AS (
  SELECT DISTINCT * FROM dump_queue
  WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
    AND started_at <> date_trunc('day', started_at)
)
SELECT d.queue_id, d.batch_id, d.pallet_id,
       CASE WHEN lower(d.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(d.line_code) LIKE '%p2%' THEN 'P2'
            WHEN lower(d.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
       CASE d.status WHEN 0 THEN 'EN COLA' WHEN 1 THEN 'ACTIVO' WHEN 2 THEN 'CONSUMIENDO' WHEN 3 THEN 'FINALIZADA' ELSE 'S/E' END AS status_label,
       d.started_at, d.ended_at, p.lot_code, p.estate_code, c.name AS product_name, d.quantity, d.boxes,
       CAST(rec.received_kg AS DECIMAL(22,3)) AS received_kg
FROM d JOIN batches b ON b.batch_id = d.batch_id
JOIN crop c ON c.article_id = b.article_id AND c.crop_code = '2'
LEFT JOIN plots p ON p.plot_id = b.plot_id
LEFT JOIN rec ON rec.batch_id = d.batch_id AND rec.pallet_id IS NOT DISTINCT FROM d.pallet_id

-- Per cold-room zone: rooms, pallet stays (pallet and location), pallets, open stays, and hours of closed stays.
WITH zl AS (
  SELECT location_id, location_name, plant,
         CASE WHEN lower(location_name) LIKE '%tunel 01%' THEN 'TUNEL 01' WHEN lower(location_name) LIKE '%tunel 02%' THEN 'TUNEL 02' WHEN lower(location_name) LIKE '%tunel 03%' THEN 'TUNEL 03' WHEN lower(location_name) LIKE '%tunel 04%' THEN 'TUNEL 04' WHEN lower(location_name) LIKE '%tunel 05%' THEN 'TUNEL 05' WHEN lower(location_name) LIKE '%tunel 06%' THEN 'TUNEL 06' WHEN lower(location_name) LIKE '%tunel 07%' THEN 'TUNEL 07' WHEN lower(location_name) LIKE '%tunel 08%' THEN 'TUNEL 08' WHEN lower(location_name) LIKE '%tunel 09%' THEN 'TUNEL 09' WHEN lower(location_name) LIKE '%tunel 10%' THEN 'TUNEL 10' WHEN lower(location_name) LIKE '%tunel 11%' THEN 'TUNEL 11' WHEN lower(location_name) LIKE '%tunel 12%' THEN 'TUNEL 12' WHEN lower(location_name) LIKE '%tunel 13%' THEN 'TUNEL 13' WHEN lower(location_name) LIKE '%tunel 14%' THEN 'TUNEL 14' WHEN lower(location_name) LIKE '%tunel 15%' THEN 'TUNEL 15' WHEN lower(location_name) LIKE '%tunel 16%' THEN 'TUNEL 16' WHEN lower(location_name) LIKE '%psm1-c01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 02%' THEN 'CAMARA 2' WHEN lower(location_name) LIKE '%camara 03%' THEN 'CAMARA 3' WHEN lower(location_name) LIKE '%camara 04%' THEN 'CAMARA 4' WHEN lower(location_name) LIKE '%camara 05%' THEN 'CAMARA 5' WHEN lower(location_name) LIKE '%camara 06%' THEN 'CAMARA 6' WHEN lower(location_name) LIKE '%camara de saldos%' THEN 'CAMARA SALDOS' WHEN lower(location_name) LIKE '%despacho%' THEN 'ZONA DESPACHO' END AS zone,
         CAST(CASE WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 1%' THEN 140 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 3%' THEN 320 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 4%' THEN 420 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 5%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 01%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 02%' THEN 400 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 03%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 04%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 05%' THEN 100 WHEN plant IN ('P3') AND lower(location_name) LIKE '%despacho%' THEN 160 END AS INTEGER) AS capacity
  FROM (SELECT *, CASE WHEN lower(warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(warehouse_name) LIKE '%p1%' THEN 'P1' WHEN lower(warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant FROM locations)
), lines AS (
  SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE pallet_id IS NOT NULL AND location_id IS NOT NULL
), running AS (
  SELECT l.*, CASE l.direction WHEN 0 THEN l.quantity WHEN 1 THEN -l.quantity ELSE 0 END AS change,
         sum(CASE l.direction WHEN 0 THEN l.quantity WHEN 1 THEN -l.quantity ELSE 0 END)
           OVER (PARTITION BY l.pallet_id, l.location_id ORDER BY l.moved_at NULLS FIRST, l.direction NULLS FIRST, l.move_line_id ROWS UNBOUNDED PRECEDING) AS balance
  FROM lines l JOIN articles a ON a.article_id = l.article_id AND a.article_type = 2
), numbered AS (
  SELECT *, sum(CASE WHEN balance > 0 AND balance - change <= 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY pallet_id, location_id ORDER BY moved_at NULLS FIRST, direction NULLS FIRST, move_line_id ROWS UNBOUNDED PRECEDING) AS stay
  FROM running
), stays AS (
  SELECT pallet_id, location_id, stay, min(moved_at) AS entered_at, min(CASE WHEN balance <= 0 THEN moved_at END) AS left_at
  FROM numbered WHERE stay > 0 GROUP BY pallet_id, location_id, stay
), x AS (
  SELECT s.*, z.zone, (epoch_us(s.left_at) - epoch_us(s.entered_at)) / 3600000000.0 AS hours
  FROM stays s JOIN zl z ON z.location_id = s.location_id
  WHERE z.zone LIKE 'CAMARA%'
)
SELECT zone, count(DISTINCT location_id) AS rooms, count(*) AS stays, count(DISTINCT pallet_id) AS pallets,
       count(*) FILTER (WHERE left_at IS NULL) AS open_stays, avg(hours) AS mean_dwell_hours, max(hours) AS max_dwell_hours
FROM x GROUP BY zone

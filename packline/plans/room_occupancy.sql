-- Distinct pallets on hand per location against room capacity.
WITH oh AS (
  SELECT pallet_id, batch_id, article_id,
         sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) AS on_hand,
         arg_max({'v': location_id}, (moved_at, move_line_id)).v AS location_id
  FROM (SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE pallet_id IS NOT NULL)
  GROUP BY pallet_id, batch_id, article_id
  HAVING sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) > 0
), ohp AS (SELECT oh.* FROM oh JOIN articles a ON a.article_id = oh.article_id AND a.article_type = 2), zl AS (
  SELECT location_id, location_name, plant,
         CASE WHEN lower(location_name) LIKE '%tunel 01%' THEN 'TUNEL 01' WHEN lower(location_name) LIKE '%tunel 02%' THEN 'TUNEL 02' WHEN lower(location_name) LIKE '%tunel 03%' THEN 'TUNEL 03' WHEN lower(location_name) LIKE '%tunel 04%' THEN 'TUNEL 04' WHEN lower(location_name) LIKE '%tunel 05%' THEN 'TUNEL 05' WHEN lower(location_name) LIKE '%tunel 06%' THEN 'TUNEL 06' WHEN lower(location_name) LIKE '%tunel 07%' THEN 'TUNEL 07' WHEN lower(location_name) LIKE '%tunel 08%' THEN 'TUNEL 08' WHEN lower(location_name) LIKE '%tunel 09%' THEN 'TUNEL 09' WHEN lower(location_name) LIKE '%tunel 10%' THEN 'TUNEL 10' WHEN lower(location_name) LIKE '%tunel 11%' THEN 'TUNEL 11' WHEN lower(location_name) LIKE '%tunel 12%' THEN 'TUNEL 12' WHEN lower(location_name) LIKE '%tunel 13%' THEN 'TUNEL 13' WHEN lower(location_name) LIKE '%tunel 14%' THEN 'TUNEL 14' WHEN lower(location_name) LIKE '%tunel 15%' THEN 'TUNEL 15' WHEN lower(location_name) LIKE '%tunel 16%' THEN 'TUNEL 16' WHEN lower(location_name) LIKE '%psm1-c01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 02%' THEN 'CAMARA 2' WHEN lower(location_name) LIKE '%camara 03%' THEN 'CAMARA 3' WHEN lower(location_name) LIKE '%camara 04%' THEN 'CAMARA 4' WHEN lower(location_name) LIKE '%camara 05%' THEN 'CAMARA 5' WHEN lower(location_name) LIKE '%camara 06%' THEN 'CAMARA 6' WHEN lower(location_name) LIKE '%camara de saldos%' THEN 'CAMARA SALDOS' WHEN lower(location_name) LIKE '%despacho%' THEN 'ZONA DESPACHO' END AS zone,
         CAST(CASE WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 1%' THEN 140 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 3%' THEN 320 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 4%' THEN 420 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 5%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 01%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 02%' THEN 400 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 03%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 04%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 05%' THEN 100 WHEN plant IN ('P3') AND lower(location_name) LIKE '%despacho%' THEN 160 END AS INTEGER) AS capacity
  FROM (SELECT *, CASE WHEN lower(warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(warehouse_name) LIKE '%p1%' THEN 'P1' WHEN lower(warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant FROM locations)
),
pl AS (SELECT location_id, count(DISTINCT pallet_id) AS pallets FROM ohp WHERE location_id IS NOT NULL GROUP BY location_id)
SELECT pl.location_id, zl.zone, zl.capacity, pl.pallets,
       CAST(round(CAST(pl.pallets AS DECIMAL(20,0)) * 100 / zl.capacity, 2) AS DECIMAL(12,2)) AS occupancy_pct
FROM pl LEFT JOIN zl ON zl.location_id = pl.location_id

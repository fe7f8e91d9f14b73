-- Distinct trimmed rework serials per pallet.
WITH s AS (SELECT DISTINCT pallet_id, trim(x) AS s FROM (SELECT pallet_id, unnest(rework_serials) AS x FROM pallet_items) WHERE x IS NOT NULL)
SELECT pallet_id, string_agg(s, ',' ORDER BY s) AS sources, CAST(count(*) AS INTEGER) AS source_count
FROM s GROUP BY pallet_id

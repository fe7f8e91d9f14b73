-- Fruit received per supplier and ISO week (Monday start).
SELECT supplier_id, CAST(date_trunc('week', doc_date) AS DATE) AS week_start,
       min(upper(trim(supplier_name))) AS supplier_name, count(*) AS lines,
       CAST(sum(net_kg) AS DECIMAL(22,3)) AS net_kg, CAST(sum(boxes) AS BIGINT) AS boxes,
       CAST(round(sum(net_kg) / nullif(sum(boxes), 0), 3) AS DECIMAL(20,3)) AS kg_per_box
FROM (SELECT DISTINCT * FROM receptions) r
GROUP BY supplier_id, week_start

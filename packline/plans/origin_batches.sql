-- Field data of every batch named as an origin of packed product.
WITH named AS (SELECT DISTINCT o.batch_id FROM (SELECT unnest(origins) AS o FROM pallet_items)),
attrs AS (
  SELECT batch_id, max(CASE WHEN x.attr_id = 50000057 THEN x.value END) AS hv, max(CASE WHEN x.attr_id = 50000210 THEN x.value END) AS guide
  FROM (SELECT batch_id, unnest(attrs) AS x FROM batches) GROUP BY batch_id
), rec AS (
  SELECT batch_id, min(supplier_id) AS supplier_id, sum(net_kg) AS kg, sum(boxes) AS bx
  FROM (SELECT DISTINCT * FROM receptions) GROUP BY batch_id
)
SELECT b.batch_id, p.lot_code, p.lot_name, p.plot_code, p.variety, p.estate_code, rec.supplier_id,
       coalesce(try_strptime(a.hv, '%m/%d/%Y'), try_strptime(a.hv, '%Y-%m-%d'))::DATE AS harvest_date,
       CASE WHEN strpos(a.guide, '-') > 0 THEN substr(a.guide, strpos(a.guide, '-') + 1) END AS guide_suffix,
       CAST(round(rec.kg / CASE WHEN coalesce(rec.bx, 0) = 0 THEN 1 ELSE rec.bx END, 3) AS DECIMAL(18,3)) AS kg_per_box
FROM batches b JOIN named n ON n.batch_id = b.batch_id
LEFT JOIN plots p ON p.plot_id = b.plot_id
LEFT JOIN attrs a ON a.batch_id = b.batch_id
LEFT JOIN rec ON rec.batch_id = b.batch_id

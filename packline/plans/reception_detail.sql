-- Weighed field pallets received on 2026-01-21, crop '2'.
WITH wh AS (SELECT warehouse_id, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id),
crop AS (
  SELECT a.article_id, a.name, g.code AS crop_code
  FROM articles a LEFT JOIN families f ON f.family_id = a.family_id
  LEFT JOIN families p ON p.family_id = f.parent_id
  LEFT JOIN families g ON g.family_id = p.parent_id
),
hv AS (
  SELECT batch_id, max(a.value) AS txt
  FROM (SELECT batch_id, unnest(attrs) AS a FROM batches) WHERE a.attr_id = 50000057 GROUP BY batch_id
)
SELECT r.reception_line_id,
       CASE WHEN lower(w.warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(w.warehouse_name) LIKE '%p1%' THEN 'P1'
            WHEN lower(w.warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant,
       CAST(r.doc_date AS DATE) AS doc_date, r.created_at, r.supplier_id, upper(trim(r.supplier_name)) AS supplier_name,
       r.batch_id, CASE WHEN r.pallet_id IS NULL THEN 'SIN PALLET' ELSE CAST(r.pallet_id AS VARCHAR) END AS pallet_label,
       p.lot_code, p.plot_code, p.variety,
       coalesce(try_strptime(hv.txt, '%m/%d/%Y'), try_strptime(hv.txt, '%Y-%m-%d'))::DATE AS harvest_date,
       CASE WHEN c.crop_code = '2' THEN c.name END AS fruit_name, r.boxes, r.net_kg
FROM (SELECT DISTINCT * FROM receptions
      WHERE doc_date >= TIMESTAMP '2026-01-21' AND doc_date < TIMESTAMP '2026-01-22') r
LEFT JOIN wh w ON w.warehouse_id = r.warehouse_id
LEFT JOIN plots p ON p.plot_id = r.plot_id
LEFT JOIN crop c ON c.article_id = r.article_id
LEFT JOIN hv ON hv.batch_id = r.batch_id

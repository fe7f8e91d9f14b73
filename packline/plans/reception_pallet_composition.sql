-- Pallet label, crate article, crates and tare per distinct reception line.
SELECT r.reception_line_id,
       CASE WHEN r.pallet_id IS NULL THEN 'SIN PALLET' ELSE CAST(r.pallet_id AS VARCHAR) END AS pallet_label,
       CASE WHEN r.pallet_id IS NULL THEN 'S/P' END AS pallet_code,
       a.name AS crate_name,
       CAST(CASE WHEN r.pallet_id IS NULL AND r.boxes IS NULL THEN 1 ELSE r.boxes END AS INTEGER) AS crates,
       CAST(CASE WHEN r.pallet_id IS NULL THEN 0 ELSE r.boxes * a.tare_kg END AS DECIMAL(23,3)) AS crate_tare_kg,
       CAST(r.gross_kg - CASE WHEN r.pallet_id IS NULL THEN 0 ELSE r.boxes * a.tare_kg END AS DECIMAL(24,3)) AS fruit_kg
FROM (SELECT DISTINCT * FROM receptions) r
LEFT JOIN articles a ON a.article_id = r.crate_article_id

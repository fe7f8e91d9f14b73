-- The wide pallet table over all build dates and crops: packed rows (FABRICADO) and transferred rows
-- (TRASPASO), with on-hand stock, one sale reservation, shipments, brand and product family levels.
WITH RECURSIVE l AS (
  SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
), s AS (
  SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS quantity, min(moved_at) AS moved_at
  FROM l GROUP BY ALL
), o AS (SELECT * FROM s WHERE direction = 1),
i AS (
  SELECT * FROM s WHERE direction = 0
    AND NOT EXISTS (SELECT 1 FROM pallet_items p WHERE p.pallet_id = s.pallet_id AND p.batch_id = s.batch_id)
), pairs AS (
  SELECT o.batch_id, o.article_id, o.pallet_id AS from_pallet_id, i.pallet_id AS to_pallet_id, o.quantity, o.moved_at
  FROM o JOIN i ON i.move_id = o.move_id AND i.batch_id = o.batch_id AND i.article_id = o.article_id
               AND i.quantity = o.quantity AND i.pallet_id <> o.pallet_id
), moved AS (
  SELECT to_pallet_id AS pallet_id, batch_id, article_id, from_pallet_id AS source_pallet_id,
         sum(quantity) AS quantity, min(moved_at) AS moved_at
  FROM pairs GROUP BY ALL
), latest AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), bases AS (
  SELECT i.pallet_id, min(i.article_id) AS base_article_id
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 0
  WHERE i.quantity > 0 GROUP BY i.pallet_id
), serials AS (
  SELECT pallet_id, min(serial) AS serial FROM pallet_items GROUP BY pallet_id
), x AS (
  SELECT m.*, src.item_id, src.line_code, src.palletizer, src.built_at, src.origins,
         CAST(src.quantity * 1000 AS HUGEINT) AS sq, CAST(m.quantity * 1000 AS HUGEINT) AS mq,
         CAST(src.boxes * 1000 AS HUGEINT) AS sb, CAST(src.net_kg * 1000 AS HUGEINT) AS sn,
         CAST(src.gross_kg * 1000 AS HUGEINT) AS sg, b.base_article_id
  FROM moved m
  LEFT JOIN latest src ON src.pallet_id = m.source_pallet_id AND src.batch_id = m.batch_id AND src.article_id = m.article_id
  LEFT JOIN bases b ON b.pallet_id = m.source_pallet_id
), moved_rows AS (
SELECT x.pallet_id, x.batch_id, x.article_id, x.source_pallet_id, 'TRASPASO' AS origin_kind, x.item_id, se.serial,
         x.line_code,
         CASE WHEN lower(x.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(x.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(x.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         x.palletizer, x.built_at, x.moved_at,
         CAST(CASE WHEN x.sq <> 0 THEN sign(x.sb * x.mq) * ((2 * abs(x.sb * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(13,0)) * CAST(0.001 AS DECIMAL(4,3)) AS boxes,
         CAST(x.quantity AS DECIMAL(13,3)) AS quantity,
         CAST(CASE WHEN x.sq <> 0 THEN sign(x.sn * x.mq) * ((2 * abs(x.sn * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(12,0)) * CAST(0.001 AS DECIMAL(4,3)) AS net_kg,
         CAST(CASE WHEN x.sq <> 0 THEN sign(x.sg * x.mq) * ((2 * abs(x.sg * x.mq) + x.sq) // (2 * x.sq)) END AS DECIMAL(12,0)) * CAST(0.001 AS DECIMAL(4,3)) AS gross_kg,
         CAST(coalesce(len(x.origins), 0) AS INTEGER) AS origin_batches, x.base_article_id
  FROM x LEFT JOIN serials se ON se.pallet_id = x.pallet_id
  
), made_rows AS (
  SELECT l.pallet_id, l.batch_id, l.article_id, l.pallet_id AS source_pallet_id, 'FABRICADO' AS origin_kind, l.item_id,
         l.serial, l.line_code,
         CASE WHEN lower(l.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(l.line_code) LIKE '%p2%' THEN 'P2'
              WHEN lower(l.line_code) LIKE '%p3%' THEN 'P3' END AS plant,
         l.palletizer, l.built_at, CAST(NULL AS TIMESTAMP) AS moved_at, l.boxes, l.quantity, l.net_kg, l.gross_kg,
         CAST(coalesce(len(l.origins), 0) AS INTEGER) AS origin_batches, b.base_article_id
  FROM latest l LEFT JOIN bases b ON b.pallet_id = l.pallet_id
), rows AS (
  SELECT * FROM made_rows UNION ALL SELECT * FROM moved_rows
), ml AS (
  SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE pallet_id IS NOT NULL
), stock AS (
  SELECT pallet_id, batch_id, article_id,
         CAST(sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) AS DECIMAL(23,3)) AS on_hand,
         arg_max({'v': warehouse_id}, (moved_at, move_line_id)).v AS warehouse_id,
         arg_max({'v': location_id}, (moved_at, move_line_id)).v AS location_id
  FROM ml GROUP BY pallet_id, batch_id, article_id
  HAVING sum(CASE direction WHEN 0 THEN quantity WHEN 1 THEN -quantity ELSE 0 END) > 0
), sale AS (
  SELECT r.pallet_id, r.batch_id, r.reservation_id, r.order_line_id, ol.order_id, ol.customer_id, ol.customer_name,
         ol.country, ol.pack_spec_code, ol.pack_spec_name, ol.boxes_per_pallet
  FROM reservations r LEFT JOIN order_lines ol ON ol.order_line_id = r.order_line_id
  WHERE r.kind = 1
  QUALIFY row_number() OVER (PARTITION BY r.pallet_id, r.batch_id ORDER BY r.reservation_id) = 1
), shipped AS (
  SELECT pallet_id, batch_id, string_agg(DISTINCT shipment_no, ',' ORDER BY shipment_no) AS shipment_nos,
         max(shipped_at) AS shipped_at
  FROM reservations WHERE shipment_no IS NOT NULL GROUP BY pallet_id, batch_id
), fam AS (
  SELECT f.family_id, CASE WHEN p.family_id IS NULL THEN NULL ELSE f.parent_id END AS parent_id
  FROM families f LEFT JOIN families p ON p.family_id = f.parent_id
), walk(family_id, node, path) AS (
  SELECT family_id, parent_id, [family_id] FROM fam
  UNION ALL
  SELECT w.family_id, f.parent_id, list_prepend(w.node, w.path) FROM walk w JOIN fam f ON f.family_id = w.node
), levels AS (
  SELECT w.family_id, l2.code AS level2_code, l2.name AS level2_name, l3.code AS level3_code, l4.code AS level4_code
  FROM walk w
  LEFT JOIN families l2 ON len(w.path) >= 2 AND l2.family_id = w.path[2]
  LEFT JOIN families l3 ON len(w.path) >= 3 AND l3.family_id = w.path[3]
  LEFT JOIN families l4 ON len(w.path) >= 4 AND l4.family_id = w.path[4]
  WHERE w.node IS NULL
), products AS (
  SELECT a.article_id, a.name AS product_name, f.name AS family_name, v.level2_code, v.level2_name, v.level3_code, v.level4_code
  FROM articles a LEFT JOIN families f ON f.family_id = a.family_id LEFT JOIN levels v ON v.family_id = a.family_id
  WHERE a.article_type = 2
)
SELECT r.*, bt.brand, p.product_name, p.family_name, p.level2_code, p.level2_name, p.level3_code, p.level4_code,
       st.on_hand, CAST(coalesce(st.on_hand, r.quantity) AS DECIMAL(23,3)) AS current_qty, st.on_hand IS NOT NULL AS in_stock,
       st.warehouse_id, st.location_id, sa.reservation_id, sa.order_line_id, sa.order_id, sa.customer_id, sa.customer_name,
       sa.country, sa.pack_spec_code, sa.pack_spec_name, sa.boxes_per_pallet, sh.shipment_nos, sh.shipped_at
FROM rows r
LEFT JOIN stock st ON st.pallet_id = r.pallet_id AND st.batch_id = r.batch_id AND st.article_id = r.article_id
LEFT JOIN sale sa ON sa.pallet_id = r.pallet_id AND sa.batch_id = r.batch_id
LEFT JOIN shipped sh ON sh.pallet_id = r.pallet_id AND sh.batch_id = r.batch_id
LEFT JOIN batches bt ON bt.batch_id = r.batch_id
LEFT JOIN products p ON p.article_id = r.article_id

-- Reserved, unshipped product in cold rooms over the stock window, from the pallet ledger: location, zone and
-- capacity, grades, lots, order attributes, load equivalents and ages at 2026-03-22; dispatched containers dropped.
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
  WHERE r.kind = 1 AND r.shipment_no IS NULL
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
), ledger AS (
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
), win AS (
  SELECT CAST(min(b)::DATE - 3 AS DATE) AS ws, CAST(max(b)::DATE + 3 AS DATE) AS we FROM (
    SELECT built.b FROM (
      SELECT m.pallet_id FROM (SELECT DISTINCT ON (move_line_id) * FROM stock_moves
                               WHERE warehouse_id IN (76, 77, 78, 79, 82, 83) AND pallet_id IS NOT NULL) m
      JOIN articles a ON a.article_id = m.article_id AND a.article_type = 1 AND upper(a.name) LIKE 'EMP/%'
      GROUP BY m.pallet_id
      HAVING sum(CASE m.direction WHEN 0 THEN m.quantity WHEN 1 THEN -m.quantity ELSE 0 END) > 0
    ) held JOIN (SELECT pallet_id, min(built_at) AS b FROM pallet_items GROUP BY pallet_id) built ON built.pallet_id = held.pallet_id
    WHERE built.b > TIMESTAMP '2025-10-01')
), zl AS (
  SELECT location_id, location_name, plant,
         CASE WHEN lower(location_name) LIKE '%tunel 01%' THEN 'TUNEL 01' WHEN lower(location_name) LIKE '%tunel 02%' THEN 'TUNEL 02' WHEN lower(location_name) LIKE '%tunel 03%' THEN 'TUNEL 03' WHEN lower(location_name) LIKE '%tunel 04%' THEN 'TUNEL 04' WHEN lower(location_name) LIKE '%tunel 05%' THEN 'TUNEL 05' WHEN lower(location_name) LIKE '%tunel 06%' THEN 'TUNEL 06' WHEN lower(location_name) LIKE '%tunel 07%' THEN 'TUNEL 07' WHEN lower(location_name) LIKE '%tunel 08%' THEN 'TUNEL 08' WHEN lower(location_name) LIKE '%tunel 09%' THEN 'TUNEL 09' WHEN lower(location_name) LIKE '%tunel 10%' THEN 'TUNEL 10' WHEN lower(location_name) LIKE '%tunel 11%' THEN 'TUNEL 11' WHEN lower(location_name) LIKE '%tunel 12%' THEN 'TUNEL 12' WHEN lower(location_name) LIKE '%tunel 13%' THEN 'TUNEL 13' WHEN lower(location_name) LIKE '%tunel 14%' THEN 'TUNEL 14' WHEN lower(location_name) LIKE '%tunel 15%' THEN 'TUNEL 15' WHEN lower(location_name) LIKE '%tunel 16%' THEN 'TUNEL 16' WHEN lower(location_name) LIKE '%psm1-c01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 01%' THEN 'CAMARA 1' WHEN lower(location_name) LIKE '%camara 02%' THEN 'CAMARA 2' WHEN lower(location_name) LIKE '%camara 03%' THEN 'CAMARA 3' WHEN lower(location_name) LIKE '%camara 04%' THEN 'CAMARA 4' WHEN lower(location_name) LIKE '%camara 05%' THEN 'CAMARA 5' WHEN lower(location_name) LIKE '%camara 06%' THEN 'CAMARA 6' WHEN lower(location_name) LIKE '%camara de saldos%' THEN 'CAMARA SALDOS' WHEN lower(location_name) LIKE '%despacho%' THEN 'ZONA DESPACHO' END AS zone,
         CAST(CASE WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 1%' THEN 140 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 3%' THEN 320 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 4%' THEN 420 WHEN plant IN ('P1', 'P2') AND lower(location_name) LIKE '%camara 5%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 01%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 02%' THEN 400 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 03%' THEN 420 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 04%' THEN 240 WHEN plant IN ('P3') AND lower(location_name) LIKE '%camara 05%' THEN 100 WHEN plant IN ('P3') AND lower(location_name) LIKE '%despacho%' THEN 160 END AS INTEGER) AS capacity
  FROM (SELECT *, CASE WHEN lower(warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(warehouse_name) LIKE '%p1%' THEN 'P1' WHEN lower(warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant FROM locations)
), grades AS (
  SELECT article_id,
         CASE WHEN len(u) >= 1 THEN coalesce(u[1].value, '') END AS category,
         CASE WHEN len(u) >= 2 THEN coalesce(u[2].value, '') END AS size
  FROM (SELECT a.article_id, list_sort(list_filter(a.traits, lambda x: x.dated_at IS NULL)) AS u FROM articles a WHERE a.article_type = 2)
), kept AS (
  SELECT g.*, z.location_name, z.zone, z.capacity, gr.category, gr.size,
         CASE WHEN CAST(g.built_at AS TIME) < TIME '06:00:00' THEN CAST(g.built_at AS DATE) - 1 ELSE CAST(g.built_at AS DATE) END AS process_day
  FROM ledger g CROSS JOIN win
  LEFT JOIN zl z ON z.location_id = g.location_id
  LEFT JOIN grades gr ON gr.article_id = g.article_id
  WHERE g.in_stock AND g.reservation_id IS NOT NULL
    AND (win.ws IS NULL OR (g.built_at >= win.ws AND g.built_at < win.we + 1))
    AND g.article_id IN (SELECT a.article_id FROM articles a JOIN families f ON f.family_id = a.family_id
                         JOIN families p ON p.family_id = f.parent_id JOIN families q ON q.family_id = p.parent_id WHERE q.code = '2')
    AND z.location_name IS NOT NULL
    AND NOT (lower(z.location_name) LIKE '%despacho%' OR lower(z.location_name) LIKE '%tunel%' OR lower(z.location_name) LIKE '%packing%')
    AND NOT coalesce(lower(g.product_name) LIKE '%mercado nacional%' OR lower(g.product_name) LIKE '%descarte%'
                     OR lower(g.product_name) LIKE '%materia seca%' OR lower(g.product_name) LIKE '%vida anaquel%', false)
    AND gr.size IS NOT NULL AND NOT lower(gr.size) LIKE '%mcdo nacional%'
), per_pallet AS (
  SELECT pallet_id, min(process_day) AS pallet_first_day, max(process_day) AS pallet_last_day FROM kept GROUP BY pallet_id
), per_order AS (
  SELECT order_id, min(process_day) AS order_first_day, max(process_day) AS order_last_day
  FROM kept WHERE order_id IS NOT NULL GROUP BY order_id
), attrs AS (
  SELECT order_id, min(external_code) AS external_code, min(exit_plant) AS exit_plant, min(container_no) AS container_no,
         min(container_status) AS container_status, min(port) AS port
  FROM order_lines GROUP BY order_id
), origin_pairs AS (
  SELECT DISTINCT batch_id, o.batch_id AS origin_batch_id FROM (SELECT batch_id, unnest(origins) AS o FROM pallet_items)
), labels AS (
  SELECT pr.batch_id,
         string_agg(DISTINCT pl.lot_code, ';' ORDER BY pl.lot_code) AS lot_codes,
         string_agg(DISTINCT pl.lot_name, ';' ORDER BY pl.lot_name) AS lot_names,
         string_agg(DISTINCT pl.plot_code, ';' ORDER BY pl.plot_code) AS plot_codes,
         string_agg(DISTINCT pl.variety, ';' ORDER BY pl.variety) AS varieties
  FROM origin_pairs pr JOIN batches b ON b.batch_id = pr.origin_batch_id JOIN plots pl ON pl.plot_id = b.plot_id
  GROUP BY pr.batch_id
), box AS (
  SELECT i.pallet_id, i.batch_id, arg_max({'v': a.name}, i.item_id).v AS box_name, arg_max(i.article_id, i.item_id) AS box_article_id
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id WHERE a.article_type = 1
  GROUP BY i.pallet_id, i.batch_id
), entered AS (
  SELECT m.pallet_id, m.batch_id, string_agg(DISTINCT w.name, ';' ORDER BY w.name) AS entry_warehouse
  FROM stock_moves m JOIN (SELECT warehouse_id, min(warehouse_name) AS name FROM locations GROUP BY warehouse_id) w ON w.warehouse_id = m.warehouse_id
  WHERE m.direction = 0 AND m.doc_type IN (2, 5) GROUP BY m.pallet_id, m.batch_id
), harvest AS (
  SELECT batch_id, max(x.value) AS t FROM (SELECT batch_id, unnest(attrs) AS x FROM batches) WHERE x.attr_id = 50000057 GROUP BY batch_id
), field AS (
  SELECT pr.batch_id, min(r.supplier_id) AS supplier_id,
         min(coalesce(try_strptime(h.t, '%m/%d/%Y'), try_strptime(h.t, '%Y-%m-%d')))::DATE AS harvest_date
  FROM origin_pairs pr LEFT JOIN receptions r ON r.batch_id = pr.origin_batch_id LEFT JOIN harvest h ON h.batch_id = pr.origin_batch_id
  GROUP BY pr.batch_id
)
SELECT k.order_id, coalesce(ol.order_series, '') || '/' || coalesce(CAST(ol.order_no AS VARCHAR), '') AS order_label, k.order_line_id,
       k.reservation_id, ol.order_date, ol.ship_date, ol.delivery_date, k.customer_name, ol.ship_address, k.country, oa.external_code, oa.exit_plant,
       oa.container_no, oa.container_status, oa.port, k.pack_spec_code, k.pack_spec_name,
       k.pallet_id, k.serial, k.batch_id, k.article_id, k.source_pallet_id, k.origin_kind, k.product_name, k.family_name,
       k.level2_code, k.level3_code, k.level4_code, k.category, k.size, k.brand, k.base_article_id, k.plant, k.line_code, k.palletizer, k.built_at, k.process_day,
       k.warehouse_id, k.location_id, k.location_name, k.zone, k.capacity, en.entry_warehouse, bx.box_article_id, k.boxes, k.quantity, k.net_kg, k.gross_kg, k.on_hand,
       k.boxes_per_pallet,
       CASE WHEN k.boxes_per_pallet > 0 THEN CAST(k.boxes AS DOUBLE) / k.boxes_per_pallet END AS pallets,
       CASE WHEN k.boxes_per_pallet > 0 THEN CAST(k.boxes AS DOUBLE) / k.boxes_per_pallet / 20 END AS containers,
       CASE WHEN strpos(bx.box_name, '(') > 0 AND strpos(bx.box_name, ')') > strpos(bx.box_name, '(')
            THEN substr(bx.box_name, strpos(bx.box_name, '(') + 1, strpos(bx.box_name, ')') - strpos(bx.box_name, '(') - 1) END AS presentation,
       lb.lot_codes, lb.lot_names, lb.plot_codes, lb.varieties, fi.supplier_id, fi.harvest_date,
       pp.pallet_first_day, pp.pallet_last_day, po.order_first_day, po.order_last_day,
       CAST(DATE '2026-03-22' - pp.pallet_first_day AS INTEGER) AS pallet_age_days,
       CAST(DATE '2026-03-22' - po.order_first_day AS INTEGER) AS order_age_days
FROM kept k
LEFT JOIN per_pallet pp ON pp.pallet_id = k.pallet_id
LEFT JOIN per_order po ON po.order_id = k.order_id
LEFT JOIN attrs oa ON oa.order_id = k.order_id
LEFT JOIN labels lb ON lb.batch_id = k.batch_id
LEFT JOIN order_lines ol ON ol.order_line_id = k.order_line_id
LEFT JOIN field fi ON fi.batch_id = k.batch_id
LEFT JOIN entered en ON en.pallet_id = k.pallet_id AND en.batch_id = k.batch_id
LEFT JOIN box bx ON bx.pallet_id = k.pallet_id AND bx.batch_id = k.batch_id
WHERE NOT coalesce(lower(oa.container_status) LIKE '%despachado%', false)

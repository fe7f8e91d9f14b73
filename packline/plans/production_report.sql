-- The production report for 2026-01-21 and crop '2': daily reception, dump, packing and confirmed-forecast
-- sections and hourly throughput of the three stages, in the report's twenty columns.
WITH RECURSIVE t AS (SELECT * FROM form_answers WHERE trim(template_ref) = '1456'),
frows AS (SELECT * FROM t WHERE template_version = (SELECT max(template_version) FROM t)),
ans AS (
  SELECT * FROM (
    SELECT answer_id, CAST(s.slot AS INTEGER) AS slot, record_id, record_no, recorded_at, technician, group_code, concept_code,
           trim(s.a) AS answer
    FROM frows, (SELECT unnest(range(1, 11)) AS slot) g(slot_n),
         LATERAL (SELECT g.slot_n AS slot, [answer1, answer2, answer3, answer4, answer5, answer6, answer7, answer8, answer9, answer10][g.slot_n] AS a) s
  ) WHERE answer IS NOT NULL AND answer <> ''
),
hdr AS (
  SELECT record_id,
         max(CASE WHEN concept_code = 'FECHA_COSECHA' AND slot = 1 THEN answer END) AS d,
         max(CASE WHEN concept_code = 'VERSION' AND slot = 1 THEN answer END) AS v,
         min(recorded_at) AS recorded_at
  FROM ans GROUP BY record_id
), ln AS (
  SELECT record_id, group_code, slot,
         max(CASE WHEN concept_code = 'PARCELA' THEN answer END) AS plot,
         max(CASE WHEN concept_code = 'PACKING' THEN answer END) AS packing,
         max(CASE WHEN concept_code = 'JABAS' THEN answer END) AS crates,
         max(CASE WHEN concept_code = 'PCT_CAL1' THEN answer END) AS c1,
         max(CASE WHEN concept_code = 'PCT_CAL2' THEN answer END) AS c2
  FROM ans WHERE group_code <> 'G0' GROUP BY record_id, group_code, slot
), frec AS (
  SELECT ln.record_id, ln.group_code, ln.slot,
         try_strptime(hdr.d, '%m/%d/%Y')::DATE AS harvest_date,
         CASE WHEN regexp_matches(hdr.v, '^[+-]?[0-9]+$') THEN TRY_CAST(hdr.v AS INTEGER) END AS version,
         CASE WHEN regexp_matches(ln.plot, '^[+-]?[0-9]+$') THEN TRY_CAST(ln.plot AS BIGINT) END AS plot_id,
         CASE WHEN regexp_matches(ln.packing, '^[+-]?[0-9]+$') THEN TRY_CAST(ln.packing AS BIGINT) END AS packing_plot_id,
         coalesce(CASE WHEN regexp_matches(ln.crates, '^[+-]?[0-9]+$') THEN TRY_CAST(ln.crates AS INTEGER) END, 0) AS crates,
         CASE WHEN regexp_matches(ln.c1, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(ln.c1 AS DECIMAL(9,2)) END AS pct_cal1,
         CASE WHEN regexp_matches(ln.c2, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(ln.c2 AS DECIMAL(9,2)) END AS pct_cal2,
         hdr.recorded_at
  FROM ln LEFT JOIN hdr ON hdr.record_id = ln.record_id
),
fl AS (
  SELECT r.record_id, r.group_code, r.slot, CAST(r.recorded_at AS DATE) AS form_date, r.harvest_date, k.lot_code AS plant,
         p.estate_code, p.variety, p.lot_code, p.plot_code, r.crates, CAST(r.crates * p.box_factor AS DECIMAL(20,3)) AS equivalent_boxes,
         r.pct_cal1, r.pct_cal2, r.version,
         CASE r.version WHEN 1 THEN 'Proyeccion' WHEN 2 THEN 'Confirmacion' WHEN 3 THEN 'Actualizacion'
              ELSE CAST(r.version AS VARCHAR) END AS version_label
  FROM frec r JOIN plots p ON p.plot_id = r.plot_id JOIN plots k ON k.plot_id = r.packing_plot_id
  WHERE CAST(r.recorded_at AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-04-30'
),
crop AS (
  SELECT a.article_id FROM articles a JOIN families f ON f.family_id = a.family_id
  JOIN families p ON p.family_id = f.parent_id JOIN families g ON g.family_id = p.parent_id WHERE g.code = '2'
), harvest AS (
  SELECT batch_id,
         coalesce(try_strptime(t, '%m/%d/%Y')::DATE, try_strptime(t, '%Y-%m-%d')::DATE) AS harvest_date
  FROM (SELECT batch_id, max(CASE WHEN a.attr_id = 50000057 THEN a.value END) AS t
        FROM (SELECT batch_id, unnest(attrs) AS a FROM batches) GROUP BY batch_id
        HAVING max(CASE WHEN a.attr_id IN (50000057, 50000210) THEN 1 END) = 1)
), wh AS (SELECT warehouse_id, min(warehouse_name) AS warehouse_name FROM locations GROUP BY warehouse_id
), fam AS (
  SELECT a.article_id, a.name, f.name AS family_name FROM articles a LEFT JOIN families f ON f.family_id = a.family_id
), rec AS (
  SELECT CASE WHEN lower(w.warehouse_name) LIKE '%p2%' THEN 'P2' WHEN lower(w.warehouse_name) LIKE '%p1%' THEN 'P1' WHEN lower(w.warehouse_name) LIKE '%p3%' THEN 'P3' END AS plant, h.harvest_date, CAST(r.doc_date AS DATE) AS process_day,
         p.lot_description AS variety, p.lot_code AS lot, p.plot_code AS plot_lot, fa.name AS family_name,
         r.net_kg, r.boxes, r.created_at
  FROM (SELECT DISTINCT * FROM receptions WHERE doc_date >= TIMESTAMP '2026-01-21' AND doc_date < TIMESTAMP '2026-01-22') r
  LEFT JOIN wh w ON w.warehouse_id = r.warehouse_id
  LEFT JOIN harvest h ON h.batch_id = r.batch_id
  LEFT JOIN plots p ON p.plot_id = r.plot_id
  LEFT JOIN fam fa ON fa.article_id = r.article_id
  WHERE r.article_id IN (SELECT article_id FROM crop)
), dmp AS (
  SELECT CASE WHEN lower(d.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(d.line_code) LIKE '%p2%' THEN 'P2' WHEN lower(d.line_code) LIKE '%p3%' THEN 'P3' END AS plant, h.harvest_date, CAST(d.started_at AS DATE) AS process_day,
         fa.name AS variety, p.lot_code AS lot, p.plot_code AS plot_lot, fa.family_name,
         d.quantity, d.boxes, d.started_at, d.ended_at
  FROM (SELECT DISTINCT * FROM dump_queue WHERE started_at >= TIMESTAMP '2026-01-21' AND started_at < TIMESTAMP '2026-01-22'
          AND started_at <> date_trunc('day', started_at)) d
  JOIN batches b ON b.batch_id = d.batch_id
  LEFT JOIN harvest h ON h.batch_id = d.batch_id
  LEFT JOIN plots p ON p.plot_id = b.plot_id
  LEFT JOIN fam fa ON fa.article_id = b.article_id
  WHERE b.article_id IN (SELECT article_id FROM crop)
), origin_pairs AS (
  SELECT DISTINCT batch_id, o.batch_id AS origin_batch_id FROM (SELECT batch_id, unnest(origins) AS o FROM pallet_items)
), labels AS (
  SELECT pr.batch_id,
         string_agg(DISTINCT pl.variety, ';' ORDER BY pl.variety) AS variety,
         string_agg(DISTINCT pl.lot_code, ';' ORDER BY pl.lot_code) AS lot,
         string_agg(DISTINCT pl.plot_code, ';' ORDER BY pl.plot_code) AS plot_lot
  FROM origin_pairs pr JOIN batches b ON b.batch_id = pr.origin_batch_id JOIN plots pl ON pl.plot_id = b.plot_id
  GROUP BY pr.batch_id
), origin_harvest AS (
  SELECT pr.batch_id, min(h.harvest_date) AS harvest_date FROM origin_pairs pr JOIN harvest h ON h.batch_id = pr.origin_batch_id GROUP BY pr.batch_id
), grades AS (
  SELECT article_id,
         CASE WHEN len(u) >= 1 THEN coalesce(u[1].value, '') END AS category,
         CASE WHEN len(u) >= 2 THEN coalesce(u[2].value, '') END AS size
  FROM (SELECT a.article_id, list_sort(list_filter(a.traits, lambda x: x.dated_at IS NULL)) AS u FROM articles a WHERE a.article_type = 2)
), pack AS (
  SELECT CASE WHEN lower(i.line_code) LIKE '%p1%' THEN 'P1' WHEN lower(i.line_code) LIKE '%p2%' THEN 'P2' WHEN lower(i.line_code) LIKE '%p3%' THEN 'P3' END AS plant, oh.harvest_date, CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END AS process_day,
         lb.variety, lb.lot, lb.plot_lot, gr.category, gr.size, fa.family_name, i.quantity, i.boxes, i.built_at
  FROM pallet_items i
  JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  LEFT JOIN fam fa ON fa.article_id = i.article_id
  LEFT JOIN labels lb ON lb.batch_id = i.batch_id
  LEFT JOIN origin_harvest oh ON oh.batch_id = i.batch_id
  LEFT JOIN grades gr ON gr.article_id = i.article_id
  WHERE i.article_id IN (SELECT article_id FROM crop)
    AND i.item_id IN (SELECT item_id FROM reservations WHERE kind = 1)
    AND CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END = DATE '2026-01-21'
), win AS (
  SELECT 'RECEPCION' AS stage, plant, process_day AS day, min(created_at) AS first_at, max(created_at) AS last_at FROM rec GROUP BY ALL
  UNION ALL
  SELECT 'VOLCADO', plant, process_day, min(started_at), max(ended_at) FROM dmp GROUP BY ALL
  UNION ALL
  SELECT 'CONFECCION', plant, process_day, min(built_at), max(built_at) FROM pack GROUP BY ALL
), rec_daily AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, round(sum(boxes), 0) AS boxes, round(sum(net_kg), 0) AS kilos
  FROM rec GROUP BY ALL
), dmp_daily AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, round(sum(boxes), 0) AS boxes, round(sum(quantity), 0) AS kilos
  FROM dmp GROUP BY ALL
), pack_daily AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, category, size,
         round(CAST(sum(quantity) AS DECIMAL(38,10)) / 8.2, 0) AS boxes, round(sum(quantity), 0) AS kilos
  FROM pack GROUP BY ALL
), prev AS (
  SELECT plant, harvest_date, variety, lot_code, plot_code, variety AS family_name, round(sum(crates), 0) AS boxes,
         round(sum(equivalent_boxes), 0) AS kilos
  FROM fl WHERE version_label = 'Confirmacion' AND harvest_date = DATE '2026-01-21'
  GROUP BY harvest_date, plant, variety, lot_code, plot_code
), hr_rep_g AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, date_trunc('hour', created_at) AS hour, sum(net_kg) AS kg, sum(boxes) AS bx,
         min(created_at) AS t0, max(created_at) AS t1
  FROM rec GROUP BY ALL
), hr_rep_pd AS (
  SELECT plant, process_day, sum(kg) AS tot, sum(bx) AS btot, count(DISTINCT hour) AS n
  FROM hr_rep_g WHERE plant IS NOT NULL GROUP BY plant, process_day
), hr_rep AS (
  SELECT g.plant, g.process_day, g.harvest_date, g.variety, g.lot, g.plot_lot, g.family_name, g.hour,
         round(g.kg, 0) AS kilos, round(g.bx, 0) AS boxes,
         CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
         round(avg(round(g.kg, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS kg_hour,
         round(pd.tot / pd.n, 0) AS rate_kg,
         round(avg(round(g.bx, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS boxes_hour,
         round(pd.btot / pd.n, 0) AS rate_boxes
  FROM hr_rep_g g LEFT JOIN hr_rep_pd pd ON pd.plant = g.plant AND pd.process_day = g.process_day
),
hr_vol_g AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, date_trunc('hour', started_at) AS hour, sum(quantity) AS kg, sum(boxes) AS bx,
         min(started_at) AS t0, max(ended_at) AS t1
  FROM dmp GROUP BY ALL
), hr_vol_pd AS (
  SELECT plant, process_day, sum(kg) AS tot, sum(bx) AS btot, count(DISTINCT hour) AS n
  FROM hr_vol_g WHERE plant IS NOT NULL GROUP BY plant, process_day
), hr_vol AS (
  SELECT g.plant, g.process_day, g.harvest_date, g.variety, g.lot, g.plot_lot, g.family_name, g.hour,
         round(g.kg, 0) AS kilos, round(g.bx, 0) AS boxes,
         CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
         round(avg(round(g.kg, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS kg_hour,
         CASE WHEN g.plant IS NULL THEN 0 ELSE round(pd.tot / pd.n, 0) END AS rate_kg,
         round(avg(round(g.bx, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS boxes_hour,
         CASE WHEN g.plant IS NULL THEN 0 ELSE round(pd.btot / pd.n, 0) END AS rate_boxes
  FROM hr_vol_g g LEFT JOIN hr_vol_pd pd ON pd.plant = g.plant AND pd.process_day = g.process_day
),
hr_conf_g AS (
  SELECT plant, process_day, harvest_date, variety, lot, plot_lot, family_name, category, size, date_trunc('hour', built_at) AS hour, sum(quantity) AS kg, sum(boxes) AS bx,
         min(built_at) AS t0, max(built_at) AS t1
  FROM pack GROUP BY ALL
), hr_conf_pd AS (
  SELECT plant, process_day, sum(kg) AS tot, sum(bx) AS btot, count(DISTINCT hour) AS n
  FROM hr_conf_g WHERE plant IS NOT NULL GROUP BY plant, process_day
), hr_conf AS (
  SELECT g.plant, g.process_day, g.harvest_date, g.variety, g.lot, g.plot_lot, g.family_name, g.category, g.size, g.hour,
         round(g.kg, 0) AS kilos, round(g.bx, 0) AS boxes,
         CAST((((epoch_us(g.t1) - epoch_us(g.t0)) // 60000000) % 60 + 60) % 60 AS INTEGER) AS span_minutes,
         round(avg(round(g.kg, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS kg_hour,
         round(pd.tot / pd.n, 0) AS rate_kg,
         round(avg(round(g.bx, 0)) OVER (PARTITION BY g.process_day, g.hour), 0) AS boxes_hour,
         round(pd.btot / pd.n, 0) AS rate_boxes
  FROM hr_conf_g g LEFT JOIN hr_conf_pd pd ON pd.plant = g.plant AND pd.process_day = g.process_day
)
SELECT 'RECEPCION' AS section, CAST(d.plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(d.process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST('S/C' AS VARCHAR) AS category, CAST('S/C' AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(first_at AS TIMESTAMP) AS first_at, CAST(last_at AS TIMESTAMP) AS last_at, CAST(NULL AS TIMESTAMP) AS hour, CAST(NULL AS INTEGER) AS span_minutes, CAST(NULL AS DECIMAL(18,0)) AS kg_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_kg, CAST(NULL AS DECIMAL(18,0)) AS boxes_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_boxes FROM rec_daily d LEFT JOIN win w ON w.stage = 'RECEPCION' AND w.plant = d.plant AND w.day = d.process_day
UNION ALL
SELECT 'VOLCADO' AS section, CAST(d.plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(d.process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST('S/C' AS VARCHAR) AS category, CAST('S/C' AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(first_at AS TIMESTAMP) AS first_at, CAST(last_at AS TIMESTAMP) AS last_at, CAST(NULL AS TIMESTAMP) AS hour, CAST(NULL AS INTEGER) AS span_minutes, CAST(NULL AS DECIMAL(18,0)) AS kg_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_kg, CAST(NULL AS DECIMAL(18,0)) AS boxes_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_boxes FROM dmp_daily d LEFT JOIN win w ON w.stage = 'VOLCADO' AND w.plant = d.plant AND w.day = d.process_day
UNION ALL
SELECT 'CONFECCION' AS section, CAST(d.plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(d.process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST(category AS VARCHAR) AS category, CAST(size AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(first_at AS TIMESTAMP) AS first_at, CAST(last_at AS TIMESTAMP) AS last_at, CAST(NULL AS TIMESTAMP) AS hour, CAST(NULL AS INTEGER) AS span_minutes, CAST(NULL AS DECIMAL(18,0)) AS kg_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_kg, CAST(NULL AS DECIMAL(18,0)) AS boxes_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_boxes FROM pack_daily d LEFT JOIN win w ON w.stage = 'CONFECCION' AND w.plant = d.plant AND w.day = d.process_day
UNION ALL
SELECT 'PREV_DIA' AS section, CAST(plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(NULL AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot_code AS VARCHAR) AS lot, CAST(plot_code AS VARCHAR) AS plot_lot, CAST('S/C' AS VARCHAR) AS category, CAST('S/C' AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(NULL AS TIMESTAMP) AS first_at, CAST(NULL AS TIMESTAMP) AS last_at, CAST(NULL AS TIMESTAMP) AS hour, CAST(NULL AS INTEGER) AS span_minutes, CAST(NULL AS DECIMAL(18,0)) AS kg_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_kg, CAST(NULL AS DECIMAL(18,0)) AS boxes_hour, CAST(NULL AS DECIMAL(18,0)) AS rate_boxes FROM prev
UNION ALL
SELECT 'HR_REP' AS section, CAST(plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST('S/C' AS VARCHAR) AS category, CAST('S/C' AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(NULL AS TIMESTAMP) AS first_at, CAST(NULL AS TIMESTAMP) AS last_at, CAST(hour AS TIMESTAMP) AS hour, CAST(span_minutes AS INTEGER) AS span_minutes, CAST(kg_hour AS DECIMAL(18,0)) AS kg_hour, CAST(rate_kg AS DECIMAL(18,0)) AS rate_kg, CAST(boxes_hour AS DECIMAL(18,0)) AS boxes_hour, CAST(rate_boxes AS DECIMAL(18,0)) AS rate_boxes FROM hr_rep
UNION ALL
SELECT 'HR_VOL' AS section, CAST(plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST('S/C' AS VARCHAR) AS category, CAST('S/C' AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(NULL AS TIMESTAMP) AS first_at, CAST(NULL AS TIMESTAMP) AS last_at, CAST(hour AS TIMESTAMP) AS hour, CAST(span_minutes AS INTEGER) AS span_minutes, CAST(kg_hour AS DECIMAL(18,0)) AS kg_hour, CAST(rate_kg AS DECIMAL(18,0)) AS rate_kg, CAST(boxes_hour AS DECIMAL(18,0)) AS boxes_hour, CAST(rate_boxes AS DECIMAL(18,0)) AS rate_boxes FROM hr_vol
UNION ALL
SELECT 'HR_CONF' AS section, CAST(plant AS VARCHAR) AS plant, CAST(harvest_date AS DATE) AS harvest_date, CAST(process_day AS DATE) AS process_day, CAST(variety AS VARCHAR) AS variety, CAST(lot AS VARCHAR) AS lot, CAST(plot_lot AS VARCHAR) AS plot_lot, CAST(category AS VARCHAR) AS category, CAST(size AS VARCHAR) AS size, CAST(family_name AS VARCHAR) AS family_name, CAST(boxes AS DECIMAL(18,0)) AS boxes, CAST(kilos AS DECIMAL(18,0)) AS kilos, CAST(NULL AS TIMESTAMP) AS first_at, CAST(NULL AS TIMESTAMP) AS last_at, CAST(hour AS TIMESTAMP) AS hour, CAST(span_minutes AS INTEGER) AS span_minutes, CAST(kg_hour AS DECIMAL(18,0)) AS kg_hour, CAST(rate_kg AS DECIMAL(18,0)) AS rate_kg, CAST(boxes_hour AS DECIMAL(18,0)) AS boxes_hour, CAST(rate_boxes AS DECIMAL(18,0)) AS rate_boxes FROM hr_conf

-- Confirmed forecast per harvest day, plant and variety on 2026-01-21.
WITH t AS (SELECT * FROM form_answers WHERE trim(template_ref) = '1456'),
rows AS (SELECT * FROM t WHERE template_version = (SELECT max(template_version) FROM t)),
ans AS (
  SELECT * FROM (
    SELECT answer_id, CAST(s.slot AS INTEGER) AS slot, record_id, record_no, recorded_at, technician, group_code, concept_code,
           trim(s.a) AS answer
    FROM rows, (SELECT unnest(range(1, 11)) AS slot) g(slot_n),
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
), rec AS (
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
         p.estate_code, p.variety, r.crates, CAST(r.crates * p.box_factor AS DECIMAL(20,3)) AS equivalent_boxes,
         r.pct_cal1, r.pct_cal2, r.version,
         CASE r.version WHEN 1 THEN 'Proyeccion' WHEN 2 THEN 'Confirmacion' WHEN 3 THEN 'Actualizacion'
              ELSE CAST(r.version AS VARCHAR) END AS version_label
  FROM rec r JOIN plots p ON p.plot_id = r.plot_id JOIN plots k ON k.plot_id = r.packing_plot_id
  WHERE CAST(r.recorded_at AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-04-30'
)
SELECT harvest_date, plant, variety, CAST(sum(crates) AS BIGINT) AS crates,
       CAST(sum(equivalent_boxes) AS DECIMAL(30,3)) AS equivalent_boxes, count(*) AS lines
FROM fl WHERE version_label = 'Confirmacion' AND harvest_date = DATE '2026-01-21'
GROUP BY harvest_date, plant, variety

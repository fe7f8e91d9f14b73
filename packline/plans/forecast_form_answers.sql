-- Non-empty trimmed answer slots of the newest version of template 1456.
WITH t AS (SELECT * FROM form_answers WHERE trim(template_ref) = '1456'),
rows AS (SELECT * FROM t WHERE template_version = (SELECT max(template_version) FROM t)),
ans AS (
  SELECT * FROM (
    SELECT answer_id, CAST(s.slot AS INTEGER) AS slot, record_id, record_no, recorded_at, technician, group_code, concept_code,
           trim(s.a) AS answer
    FROM rows, (SELECT unnest(range(1, 11)) AS slot) g(slot_n),
         LATERAL (SELECT g.slot_n AS slot, [answer1, answer2, answer3, answer4, answer5, answer6, answer7, answer8, answer9, answer10][g.slot_n] AS a) s
  ) WHERE answer IS NOT NULL AND answer <> ''
)
SELECT answer_id, slot, record_id, record_no, recorded_at, technician, group_code, concept_code, answer FROM ans

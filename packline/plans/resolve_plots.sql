-- Distinct plot answers of all forms, resolved to plots.
WITH a AS (
  SELECT DISTINCT trim(x) AS answer
  FROM (SELECT unnest([answer1, answer2, answer3, answer4, answer5, answer6, answer7, answer8, answer9, answer10]) AS x
        FROM form_answers WHERE concept_code = 'PARCELA')
  WHERE x IS NOT NULL AND trim(x) <> ''
), r AS (SELECT answer, CASE WHEN regexp_matches(answer, '^[+-]?[0-9]+$') THEN TRY_CAST(answer AS BIGINT) END AS plot_id FROM a)
SELECT r.answer, r.plot_id, p.site_id, p.estate_code, p.estate_name, p.species, p.variety, p.lot_code, p.box_factor
FROM r LEFT JOIN plots p ON p.plot_id = r.plot_id

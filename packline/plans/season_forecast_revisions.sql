WITH newest AS (
    SELECT * FROM form_answers WHERE trim(template_ref) = '1456'
    QUALIFY template_version = max(template_version) OVER ()
), slots AS (
    SELECT record_id, recorded_at, group_code, concept_code, slot, trim(answer) AS answer
    FROM (
        SELECT record_id, recorded_at, group_code, concept_code, unnest(range(1, 11)) AS slot,
               unnest([answer1, answer2, answer3, answer4, answer5, answer6, answer7, answer8, answer9, answer10]) AS answer
        FROM newest)
    WHERE trim(answer) != ''
), header AS (
    SELECT record_id, max(answer) FILTER (concept_code = 'FECHA_COSECHA' AND slot = 1) AS harvest,
           max(answer) FILTER (concept_code = 'VERSION' AND slot = 1) AS version, CAST(min(recorded_at) AS DATE) AS form_date
    FROM slots GROUP BY record_id
), lines AS (
    SELECT record_id, max(answer) FILTER (concept_code = 'PARCELA') AS plot, max(answer) FILTER (concept_code = 'PACKING') AS packing,
           max(answer) FILTER (concept_code = 'JABAS') AS crates
    FROM slots WHERE group_code != 'G0' GROUP BY record_id, group_code, slot
), resolved AS (
    SELECT p.plot_id, p.crop_code, form_date, CAST(try_strptime(harvest, '%m/%d/%Y') AS DATE) AS harvest_date, TRY_CAST(version AS INT) AS version,
           CASE WHEN regexp_full_match(crates, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(crates AS INT), 0) ELSE 0 END AS crates
    FROM lines JOIN header USING (record_id)
    JOIN plots p ON regexp_full_match(plot, '[+-]?[0-9]+') AND p.plot_id = TRY_CAST(plot AS BIGINT)
    JOIN plots q ON regexp_full_match(packing, '[+-]?[0-9]+') AND q.plot_id = TRY_CAST(packing AS BIGINT)
), crops AS (
    SELECT *, CASE WHEN upper(name) LIKE '%UVA%' THEN '2' WHEN upper(name) LIKE '%PALTA%' THEN '3' WHEN upper(name) LIKE '%ARANDANO%' THEN '4' END AS crop_code
    FROM seasons
), harvests AS (
    SELECT batch_id, coalesce(try_strptime(t, '%m/%d/%Y'), try_strptime(t, '%Y-%m-%d'))::DATE AS harvest_date
    FROM (SELECT batch_id, list_max(list_transform(list_filter(attrs, lambda a: a.attr_id = 50000057), lambda a: a.value)) AS t FROM batches)
), received AS (
    SELECT plot_id, harvest_date, sum(boxes) AS received
    FROM (SELECT DISTINCT * FROM receptions) JOIN harvests USING (batch_id)
    WHERE harvest_date IS NOT NULL GROUP BY ALL
)
SELECT season_id, plot_id, harvest_date, sum(crates) FILTER (version = 1) AS projected, sum(crates) FILTER (version = 2) AS confirmed,
       sum(crates) FILTER (version = 3) AS updated, any_value(received) AS received
FROM resolved r JOIN crops s ON s.crop_code = r.crop_code AND form_date BETWEEN start_date AND end_date
LEFT JOIN received USING (plot_id, harvest_date)
WHERE harvest_date IS NOT NULL AND version IN (1, 2, 3)
GROUP BY season_id, plot_id, harvest_date

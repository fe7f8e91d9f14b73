-- Harvest date and guide number per batch; the largest text wins.
WITH a AS (SELECT batch_id, unnest(attrs) AS x FROM batches),
p AS (
  SELECT batch_id, max(CASE WHEN x.attr_id = 50000057 THEN x.value END) AS harvest_date_text,
         max(CASE WHEN x.attr_id = 50000210 THEN x.value END) AS guide_no
  FROM a WHERE x.attr_id IN (50000057, 50000210) GROUP BY batch_id
)
SELECT batch_id, harvest_date_text,
       coalesce(try_strptime(harvest_date_text, '%m/%d/%Y'), try_strptime(harvest_date_text, '%Y-%m-%d'))::DATE AS harvest_date,
       guide_no,
       CASE WHEN strpos(guide_no, '-') > 0 THEN substr(guide_no, strpos(guide_no, '-') + 1) END AS guide_suffix
FROM p

-- Process day of produced batches with a 06:00:00 cutoff.
SELECT batch_id, built_at,
       CASE WHEN CAST(built_at AS TIME) < TIME '06:00:00' THEN CAST(built_at AS DATE) - 1 ELSE CAST(built_at AS DATE) END AS process_day
FROM batches WHERE upper(trim(series)) = 'PRD'

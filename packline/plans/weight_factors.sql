-- Distinct (batch, kilos per unit) of lines received 2026-01-19 to 2026-01-21.
SELECT DISTINCT batch_id,
       CAST(CASE WHEN quantity = 0 THEN 1 ELSE round(CAST(net_kg AS DECIMAL(38,12)) / quantity, 6) END AS DECIMAL(20,6)) AS factor
FROM (SELECT DISTINCT * FROM receptions
      WHERE doc_date >= TIMESTAMP '2026-01-19' AND doc_date < TIMESTAMP '2026-01-22') r
WHERE net_kg IS NOT NULL

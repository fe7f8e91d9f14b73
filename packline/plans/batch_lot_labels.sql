-- Per produced batch, sorted ';'-lists of the field lots, names, descriptions, plots and varieties behind it.
WITH pairs AS (
  SELECT DISTINCT batch_id, o.batch_id AS origin_batch_id
  FROM (SELECT batch_id, unnest(origins) AS o FROM pallet_items)
), x AS (
  SELECT p.batch_id, pl.lot_code, pl.lot_name, pl.lot_description, pl.plot_code, pl.variety
  FROM pairs p JOIN batches b ON b.batch_id = p.origin_batch_id JOIN plots pl ON pl.plot_id = b.plot_id
)
SELECT batch_id,
       string_agg(DISTINCT lot_code, ';' ORDER BY lot_code) AS lot_codes,
       string_agg(DISTINCT lot_name, ';' ORDER BY lot_name) AS lot_names,
       string_agg(DISTINCT lot_description, ';' ORDER BY lot_description) AS lot_descriptions,
       string_agg(DISTINCT plot_code, ';' ORDER BY plot_code) AS plot_codes,
       string_agg(DISTINCT variety, ';' ORDER BY variety) AS varieties
FROM x GROUP BY batch_id

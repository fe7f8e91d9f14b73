-- Kilos packed per field supplier (by origin share of the latest product items) against kilos received.
WITH prod AS (
  SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
), latest AS (
  SELECT * FROM prod QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id, article_id ORDER BY item_id DESC) = 1
), o AS (
  SELECT item_id, CAST(quantity AS DOUBLE) AS kg, unnest(origins) AS o FROM latest WHERE len(origins) > 0
), tot AS (
  SELECT item_id, sum(CAST(o.quantity AS DOUBLE)) AS total FROM o GROUP BY item_id
), credit AS (
  SELECT o.o.batch_id AS batch_id, sum(o.kg * CAST(o.o.quantity AS DOUBLE) / tot.total) AS packed_kg
  FROM o JOIN tot USING (item_id) WHERE tot.total <> 0 GROUP BY 1
), rec AS (SELECT DISTINCT * FROM receptions),
supplier_of AS (SELECT batch_id, min(supplier_id) AS supplier_id FROM rec GROUP BY batch_id),
received AS (
  SELECT supplier_id, min(upper(trim(supplier_name))) AS supplier_name, count(DISTINCT batch_id) AS field_batches,
         CAST(sum(net_kg) AS DECIMAL(22,3)) AS received_kg
  FROM rec GROUP BY supplier_id
), packed AS (
  SELECT s.supplier_id, sum(c.packed_kg) AS packed_kg FROM credit c JOIN supplier_of s USING (batch_id) GROUP BY 1
)
SELECT r.supplier_id, r.supplier_name, r.field_batches, r.received_kg, p.packed_kg,
       p.packed_kg * 100 / CAST(nullif(r.received_kg, 0) AS DOUBLE) AS packout_pct
FROM received r LEFT JOIN packed p USING (supplier_id)

-- Product and box articles packed on the same pallet and batch.
WITH t AS (SELECT DISTINCT i.pallet_id, i.batch_id, i.article_id, a.article_type
           FROM pallet_items i JOIN articles a ON a.article_id = i.article_id)
SELECT p.article_id AS product_id, b.article_id AS box_id, a.name AS box_name, a.box_kg,
       count(DISTINCT p.pallet_id) AS pallets
FROM t p JOIN t b ON b.pallet_id = p.pallet_id AND b.batch_id = p.batch_id AND b.article_type = 1
JOIN articles a ON a.article_id = b.article_id
WHERE p.article_type = 2
GROUP BY p.article_id, b.article_id, a.name, a.box_kg

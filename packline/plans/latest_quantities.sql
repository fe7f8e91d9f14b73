-- Product and box quantity of each pallet and batch from its latest items.
WITH latest AS (
  SELECT i.*, a.article_type FROM pallet_items i JOIN articles a ON a.article_id = i.article_id
  QUALIFY row_number() OVER (PARTITION BY i.pallet_id, i.batch_id, i.article_id ORDER BY i.item_id DESC) = 1
), p AS (
  SELECT pallet_id, batch_id, arg_max(article_id, item_id) AS product_article_id, arg_max(quantity, item_id) AS product_qty
  FROM latest WHERE article_type = 2 GROUP BY pallet_id, batch_id
), b AS (
  SELECT pallet_id, batch_id, arg_max(quantity, item_id) AS box_qty FROM latest WHERE article_type = 1 GROUP BY pallet_id, batch_id
)
SELECT p.pallet_id, p.batch_id, p.product_article_id, p.product_qty, b.box_qty
FROM p LEFT JOIN b ON b.pallet_id = p.pallet_id AND b.batch_id = p.batch_id

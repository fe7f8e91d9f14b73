-- Pallets and containers per reservation of a product item, and the box presentation.
WITH box AS (
  SELECT i.pallet_id, i.batch_id, arg_max({'v': a.name}, i.item_id).v AS box_name
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id WHERE a.article_type = 1
  GROUP BY i.pallet_id, i.batch_id
), x AS (
  SELECT r.reservation_id, i.boxes, ol.boxes_per_pallet, b.box_name
  FROM reservations r
  JOIN pallet_items i ON i.item_id = r.item_id
  JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  LEFT JOIN order_lines ol ON ol.order_line_id = r.order_line_id
  LEFT JOIN box b ON b.pallet_id = i.pallet_id AND b.batch_id = i.batch_id
)
SELECT reservation_id, boxes, boxes_per_pallet,
       CAST(boxes AS DOUBLE) / nullif(boxes_per_pallet, 0) AS pallets,
       CAST(boxes AS DOUBLE) / nullif(boxes_per_pallet, 0) / 20 AS containers,
       CAST(boxes_per_pallet * 20 AS INTEGER) AS boxes_per_container,
       CASE WHEN strpos(box_name, '(') > 0 AND strpos(box_name, ')') > strpos(box_name, '(')
            THEN substr(box_name, strpos(box_name, '(') + 1, strpos(box_name, ')') - strpos(box_name, '(') - 1) END AS presentation
FROM x

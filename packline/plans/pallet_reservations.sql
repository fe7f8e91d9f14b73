-- Sale reservations of items with characteristics, with their order line.
SELECT r.reservation_id, r.batch_id, r.pallet_id, ol.order_id,
       concat(coalesce(ol.order_series, ''), '/', coalesce(CAST(ol.order_no AS VARCHAR), '')) AS order_label,
       ol.line_no, ol.customer_name, ol.ship_address, ol.country, ol.pack_spec_code, ol.pack_spec_name,
       ol.boxes_per_pallet, ol.order_date, ol.ship_date, ol.delivery_date
FROM reservations r
JOIN order_lines ol ON ol.order_line_id = r.order_line_id
WHERE r.kind = 1 AND r.item_id IN (
  SELECT i.item_id FROM pallet_items i JOIN articles a ON a.article_id = i.article_id WHERE len(a.traits) > 0)

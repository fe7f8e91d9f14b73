-- Kilos of shipped reservations split over their items' field batches, per order, estate, lot and variety.
WITH sold AS (
  SELECT r.reservation_id, l.order_id, r.pallet_id, r.quantity::DOUBLE AS kg, list_filter(i.origins, lambda o: o.quantity > 0) AS parts
  FROM reservations r JOIN order_lines l ON l.order_line_id = r.order_line_id LEFT JOIN pallet_items i ON i.item_id = r.item_id
  WHERE r.kind = 1 AND r.shipment_no IS NOT NULL
), split AS (
  SELECT order_id, pallet_id, o.batch_id, kg * o.quantity::DOUBLE / total AS kg FROM (
    SELECT order_id, pallet_id, kg, unnest(parts) AS o, list_sum(list_transform(parts, lambda x: x.quantity::DOUBLE)) AS total FROM sold)
  UNION ALL SELECT order_id, pallet_id, NULL, kg FROM sold WHERE coalesce(len(parts), 0) = 0
), harvest AS (
  SELECT batch_id, max(x.value) AS t FROM (SELECT batch_id, unnest(attrs) AS x FROM batches) WHERE x.attr_id = 50000057 GROUP BY batch_id
)
SELECT s.order_id, p.estate_code, p.lot_code, p.variety, sum(s.kg) AS shipped_kg, count(DISTINCT s.pallet_id) AS pallets,
       count(DISTINCT s.batch_id) AS field_batches,
       min(coalesce(try_strptime(h.t, '%m/%d/%Y'), try_strptime(h.t, '%Y-%m-%d')))::DATE AS first_harvest,
       max(coalesce(try_strptime(h.t, '%m/%d/%Y'), try_strptime(h.t, '%Y-%m-%d')))::DATE AS last_harvest
FROM split s LEFT JOIN batches b ON b.batch_id = s.batch_id LEFT JOIN harvest h ON h.batch_id = s.batch_id LEFT JOIN plots p ON p.plot_id = b.plot_id
GROUP BY s.order_id, p.estate_code, p.lot_code, p.variety

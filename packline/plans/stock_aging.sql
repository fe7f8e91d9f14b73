-- Age of reserved, unshipped product per pallet and order at 2026-03-22 00:01.
WITH r AS (
  SELECT i.pallet_id, ol.order_id,
         CASE WHEN CAST(i.built_at AS TIME) < TIME '06:00:00' THEN CAST(i.built_at AS DATE) - 1 ELSE CAST(i.built_at AS DATE) END AS d
  FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
  JOIN reservations res ON res.item_id = i.item_id AND res.kind = 1 AND res.shipment_no IS NULL
  LEFT JOIN order_lines ol ON ol.order_line_id = res.order_line_id
), pp AS (SELECT pallet_id, min(d) AS f, max(d) AS l FROM r GROUP BY pallet_id),
po AS (SELECT order_id, min(d) AS f, max(d) AS l FROM r GROUP BY order_id)
SELECT x.pallet_id, x.order_id, pp.f AS pallet_first, pp.l AS pallet_last, po.f AS order_first, po.l AS order_last,
       CAST(DATE '2026-03-22' - pp.f AS INTEGER) AS pallet_age_days, CAST(DATE '2026-03-22' - po.f AS INTEGER) AS order_age_days
FROM (SELECT DISTINCT pallet_id, order_id FROM r) x
JOIN pp ON pp.pallet_id = x.pallet_id
LEFT JOIN po ON po.order_id IS NOT DISTINCT FROM x.order_id

WITH latest AS (
    SELECT i.* FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 2
    QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id, i.article_id ORDER BY item_id DESC) = 1
), box AS (
    SELECT pallet_id, batch_id, i.article_id AS box_id FROM pallet_items i JOIN articles a ON a.article_id = i.article_id AND a.article_type = 1
    QUALIFY row_number() OVER (PARTITION BY pallet_id, batch_id ORDER BY item_id DESC) = 1
), sums AS (
    SELECT upper(trim(line_code)) AS line_code,
           CAST(built_at AS DATE) - CASE WHEN CAST(built_at AS TIME) < TIME '06:00:00' THEN 1 ELSE 0 END AS process_day,
           article_id AS product_id, box_id, sum(quantity) AS packed_kg, sum(boxes) AS boxes
    FROM latest LEFT JOIN box USING (pallet_id, batch_id)
    WHERE boxes IS NOT NULL
    GROUP BY ALL
)
SELECT line_code, process_day, s.product_id, s.box_id, packed_kg, boxes, boxes * kg AS standard_kg, packed_kg - boxes * kg AS giveaway_kg,
       round((packed_kg - boxes * kg) * 100 / nullif(boxes * kg, 0), 2) AS giveaway_pct
FROM sums s LEFT JOIN product_box_standard_weights w ON w.product_id = s.product_id AND w.box_id = s.box_id

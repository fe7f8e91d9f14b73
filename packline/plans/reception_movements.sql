-- Reception entries of the batches dated 2026-01-21, with the upper family levels of the batch article.
SELECT m.move_line_id, m.moved_at, m.warehouse_id, m.pallet_id, m.batch_id, b.article_id, m.quantity,
       p1.code AS level4_code, p2.code AS level3_code, p3.code AS level2_code
FROM (SELECT DISTINCT * FROM stock_moves WHERE doc_type = 2 AND direction = 0) m
JOIN batches b ON b.batch_id = m.batch_id
 AND b.batch_date >= TIMESTAMP '2026-01-21' AND b.batch_date < TIMESTAMP '2026-01-22'
LEFT JOIN articles a ON a.article_id = b.article_id
LEFT JOIN families f ON f.family_id = a.family_id
LEFT JOIN families p1 ON p1.family_id = f.parent_id
LEFT JOIN families p2 ON p2.family_id = p1.parent_id
LEFT JOIN families p3 ON p3.family_id = p2.parent_id

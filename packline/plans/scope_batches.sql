-- Batches dated 2026-01-21 whose article's family has crop '2' as grandparent.
SELECT b.batch_id, b.article_id, b.series, b.batch_date, b.built_at, g.code AS crop_code
FROM batches b JOIN articles a ON a.article_id = b.article_id
JOIN families f ON f.family_id = a.family_id
JOIN families p ON p.family_id = f.parent_id
JOIN families g ON g.family_id = p.parent_id
WHERE b.batch_date >= TIMESTAMP '2026-01-21' AND b.batch_date < TIMESTAMP '2026-01-22' AND g.code = '2'

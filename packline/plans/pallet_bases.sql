-- Pallet-base articles with positive quantity under each pallet.
SELECT i.pallet_id, min(i.serial) AS serial, i.article_id, min(a.name) AS base_name
FROM pallet_items i JOIN articles a ON a.article_id = i.article_id
WHERE a.article_type = 0 AND i.quantity > 0
GROUP BY i.pallet_id, i.article_id

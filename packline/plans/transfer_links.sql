-- Overlaps of the running totals of what left and what arrived in each move.
WITH lines AS (
    SELECT DISTINCT ON (move_line_id) * FROM stock_moves WHERE doc_type IN (0, 17) AND pallet_id IS NOT NULL
), sums AS (
    SELECT move_id, batch_id, article_id, pallet_id, direction, sum(quantity) AS q
    FROM lines GROUP BY ALL HAVING sum(quantity) > 0
), kept AS (
    SELECT * FROM sums s
    WHERE direction = 1 OR (direction = 0 AND NOT EXISTS (SELECT 1 FROM pallet_items i WHERE i.pallet_id = s.pallet_id AND i.batch_id = s.batch_id))
), laid AS (
    SELECT *, sum(q) OVER (PARTITION BY move_id, batch_id, article_id, direction ORDER BY q, pallet_id ROWS UNBOUNDED PRECEDING) AS hi FROM kept
)
SELECT o.move_id, o.batch_id, o.article_id, o.pallet_id AS from_pallet_id, i.pallet_id AS to_pallet_id,
       least(o.hi, i.hi) - greatest(o.hi - o.q, i.hi - i.q) AS quantity
FROM laid o JOIN laid i USING (move_id, batch_id, article_id)
WHERE o.direction = 1 AND i.direction = 0 AND o.pallet_id != i.pallet_id
  AND least(o.hi, i.hi) > greatest(o.hi - o.q, i.hi - i.q)

-- Factors are rounded in whole millionths, so ties round away from zero exactly.
WITH events AS (
    SELECT DISTINCT 'CONSUMO' AS kind, move_line_id AS event_id, moved_at AS event_at, m.batch_id, m.pallet_id, m.quantity, stock_unit
    FROM stock_moves m JOIN articles a ON a.article_id = m.article_id AND a.article_type = 2
    WHERE doc_type = 5 AND direction = 1
    UNION ALL
    SELECT DISTINCT 'DEVOLUCION', queue_id, started_at, d.batch_id, d.pallet_id, d.quantity, stock_unit
    FROM dump_queue d LEFT JOIN batches b ON b.batch_id = d.batch_id LEFT JOIN articles a ON a.article_id = b.article_id
    WHERE entity_type = 3 AND d.quantity < 0
), lines AS (
    SELECT DISTINCT batch_id, created_at, reception_line_id, CAST(net_kg * 1000 AS HUGEINT) AS n, CAST(quantity * 1000 AS HUGEINT) AS q
    FROM receptions WHERE net_kg IS NOT NULL
), found AS (
    SELECT e.*, l.n, l.q
    FROM events e LEFT JOIN lines l ON l.batch_id = e.batch_id AND l.created_at <= e.event_at
    WHERE event_at IS NOT NULL AND CAST(event_at AS TIME) != TIME '00:00:00'
    QUALIFY row_number() OVER (PARTITION BY kind, event_id ORDER BY created_at DESC NULLS LAST, reception_line_id DESC) = 1
), weighed AS (
    SELECT *, CASE WHEN upper(trim(stock_unit)) = 'KG' OR q IS NULL OR q = 0 THEN 1000000
                   ELSE sign(n) * sign(q) * ((2 * abs(n) * 1000000 + abs(q)) // (2 * abs(q))) END AS millionths
    FROM found
)
SELECT kind, event_id, event_at, batch_id, pallet_id, quantity, millionths / 1e6 AS factor,
       sign(quantity) * sign(millionths) * ((2 * CAST(abs(quantity) * 1000 AS HUGEINT) * abs(millionths) + 1000000) // 2000000) / 1e3 AS weight_kg
FROM weighed

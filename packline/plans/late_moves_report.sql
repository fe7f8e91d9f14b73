-- Lines logged more than 24 hours after they happened, per logging day.
WITH l AS (SELECT *, (epoch_us(logged_at) - epoch_us(moved_at)) / 3600000000.0 AS delay FROM (SELECT DISTINCT ON (move_line_id) * FROM stock_moves))
SELECT CAST(logged_at AS DATE) AS logged_day,
       count(*) FILTER (WHERE delay > 24) AS late_lines, count(*) AS all_lines,
       max(delay) FILTER (WHERE delay > 24) AS max_delay_hours,
       min(moved_at) FILTER (WHERE delay > 24) AS earliest_moved_at
FROM l GROUP BY logged_day HAVING count(*) FILTER (WHERE delay > 24) > 0

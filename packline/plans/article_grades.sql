-- Category and size: first and second undated trait by trait id.
WITH t AS (
  SELECT a.article_id, list_sort(list_filter(a.traits, lambda x: x.dated_at IS NULL)) AS u
  FROM articles a WHERE a.article_type = 2
)
SELECT article_id,
       CASE WHEN len(u) >= 1 THEN coalesce(u[1].value, '') END AS category,
       CASE WHEN len(u) >= 2 THEN coalesce(u[2].value, '') END AS size
FROM t

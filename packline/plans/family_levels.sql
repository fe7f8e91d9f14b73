-- Depth, path and upper levels of every family, by recursive walk to the root.
WITH RECURSIVE fam AS (
  SELECT f.family_id, CASE WHEN p.family_id IS NULL THEN NULL ELSE f.parent_id END AS parent_id, f.code, f.name
  FROM families f LEFT JOIN families p ON p.family_id = f.parent_id
), walk(family_id, node, path) AS (
  SELECT family_id, parent_id, [family_id] FROM fam
  UNION ALL
  SELECT w.family_id, f.parent_id, list_prepend(w.node, w.path) FROM walk w JOIN fam f ON f.family_id = w.node
), done AS (SELECT family_id, path FROM walk WHERE node IS NULL)
SELECT d.family_id, CAST(len(d.path) AS INTEGER) AS depth, array_to_string(d.path, ',') AS path,
       l2.code AS level2_code, l2.name AS level2_name, l3.code AS level3_code, l4.code AS level4_code
FROM done d
LEFT JOIN families l2 ON len(d.path) >= 2 AND l2.family_id = d.path[2]
LEFT JOIN families l3 ON len(d.path) >= 3 AND l3.family_id = d.path[3]
LEFT JOIN families l4 ON len(d.path) >= 4 AND l4.family_id = d.path[4]

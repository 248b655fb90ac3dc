WITH RECURSIVE toks AS (
  SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM hero_links),
adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id, list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
  FROM toks WHERE len(t) > 0),
edges AS (SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(neighbors) AS dst FROM adj)
          WHERE src IS NOT NULL AND dst IS NOT NULL),
bfs(id, d) AS (
  SELECT 1000::BIGINT, 0
  UNION
  SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.d < 10),
levels AS (SELECT id, min(d) AS distance FROM bfs GROUP BY id),
names_raw AS (
  SELECT TRY_CAST(trim(string_split(value, '"')[1]) AS BIGINT) AS id, trim(string_split(value, '"')[2]) AS name
  FROM hero_names WHERE len(string_split(value, '"')) >= 3),
names AS (SELECT id, min(name) AS name FROM names_raw WHERE id IS NOT NULL GROUP BY id),
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM names),
vertices AS (SELECT ids.id, coalesce(names.name, 'Nobody') AS name FROM ids LEFT JOIN names ON names.id = ids.id)
SELECT v.id, v.name, l.distance::INTEGER AS distance FROM vertices v LEFT JOIN levels l ON l.id = v.id

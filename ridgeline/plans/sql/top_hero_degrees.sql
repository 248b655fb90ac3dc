WITH toks AS (
  SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM hero_links),
adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id, list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
  FROM toks WHERE len(t) > 0), names_raw AS (
  SELECT TRY_CAST(trim(string_split(value, '"')[1]) AS BIGINT) AS id, trim(string_split(value, '"')[2]) AS name
  FROM hero_names WHERE len(string_split(value, '"')) >= 3),
names AS (SELECT id, min(name) AS name FROM names_raw WHERE id IS NOT NULL GROUP BY id), edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adj),
e AS (SELECT * FROM edges WHERE dst IS NOT NULL),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
top AS (SELECT d.id, names.name, d.degree FROM d JOIN names ON names.id = d.id ORDER BY d.degree DESC, d.id LIMIT 10)
SELECT (row_number() OVER (ORDER BY degree DESC, id))::INTEGER AS position, id, name, degree FROM top

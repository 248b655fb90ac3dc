WITH toks AS (
  SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM hero_links),
adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id, list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
  FROM toks WHERE len(t) > 0), names_raw AS (
  SELECT TRY_CAST(trim(string_split(value, '"')[1]) AS BIGINT) AS id, trim(string_split(value, '"')[2]) AS name
  FROM hero_names WHERE len(string_split(value, '"')) >= 3),
names AS (SELECT id, min(name) AS name FROM names_raw WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT id, sum(len(neighbors))::BIGINT AS connections FROM adj GROUP BY id),
top AS (SELECT * FROM c ORDER BY connections DESC, id DESC LIMIT 1)
SELECT top.id, names.name, top.connections FROM top LEFT JOIN names ON names.id = top.id

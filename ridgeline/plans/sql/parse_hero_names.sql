WITH names_raw AS (
  SELECT TRY_CAST(trim(string_split(value, '"')[1]) AS BIGINT) AS id, trim(string_split(value, '"')[2]) AS name
  FROM hero_names WHERE len(string_split(value, '"')) >= 3),
names AS (SELECT id, min(name) AS name FROM names_raw WHERE id IS NOT NULL GROUP BY id)
SELECT id, name FROM names_raw

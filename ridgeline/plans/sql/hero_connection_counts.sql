WITH toks AS (
  SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM hero_links),
adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id, list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
  FROM toks WHERE len(t) > 0)
SELECT id, sum(len(neighbors))::BIGINT AS connections FROM adj GROUP BY id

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
hit AS (SELECT min(distance) AS distance FROM levels WHERE id = 14),
parents AS (
  SELECT count(DISTINCT e.src) AS directions
  FROM edges e JOIN levels l ON l.id = e.src, hit
  WHERE e.dst = 14 AND l.distance = hit.distance - 1)
SELECT 1000::BIGINT AS source, 14::BIGINT AS target, hit.distance::INTEGER AS distance,
       CASE WHEN hit.distance IS NULL THEN 0 ELSE parents.directions END::BIGINT AS directions
FROM hit, parents

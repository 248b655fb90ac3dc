WITH p AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY n DESC, movie_id))::INTEGER AS position, movie_id, n
FROM p ORDER BY n DESC, movie_id LIMIT 10

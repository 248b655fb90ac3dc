WITH p AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY p.n, p.movie_id))::INTEGER AS position, p.movie_id, m.title, p.n
FROM p LEFT JOIN movies m ON m.movie_id = p.movie_id

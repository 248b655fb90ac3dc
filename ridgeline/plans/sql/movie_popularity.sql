SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id

WITH r AS (SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL)
SELECT a.user_id, (SELECT count(*) FROM r b WHERE b.user_id = a.user_id) AS n_ratings,
       count(*) FILTER (WHERE a.movie_id < c.movie_id) AS n_pairs
FROM r a JOIN r c ON a.user_id = c.user_id
GROUP BY a.user_id

WITH s AS (
  SELECT movie_id, count(rating) AS n_ratings, avg(rating)::DOUBLE AS mean_rating, count(DISTINCT user_id) AS n_users
  FROM ratings GROUP BY movie_id)
SELECT s.movie_id, m.title, s.n_ratings, s.mean_rating, s.n_users
FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id

WITH r AS (SELECT user_id, movie_id, rating::BIGINT AS rating FROM ratings WHERE rating IS NOT NULL),
pairs AS (
  SELECT a.movie_id AS movie1, b.movie_id AS movie2, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
s AS (
  SELECT movie1, movie2, sum(x * y)::BIGINT AS sxy, sum(x * x)::BIGINT AS sxx, sum(y * y)::BIGINT AS syy,
         count(*) AS n_pairs
  FROM pairs GROUP BY movie1, movie2)
SELECT movie1, movie2,
       CASE WHEN sxx > 0 AND syy > 0 THEN least(sxy::DOUBLE / (sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE)), 1.0) END
         AS score,
       n_pairs
FROM s

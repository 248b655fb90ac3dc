SELECT rating, count(*) AS n FROM ratings GROUP BY rating

SELECT age, count(*) AS n FROM people GROUP BY age

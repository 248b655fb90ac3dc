SELECT age,
       CASE WHEN count(friends) > 0 THEN trunc(sum(friends)::DOUBLE / count(friends)) END::BIGINT AS friends_avg
FROM people GROUP BY age

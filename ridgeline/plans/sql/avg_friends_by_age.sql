SELECT age,
       CASE WHEN count(friends) > 0 THEN
         sign(sum(friends)) * floor((200 * abs(sum(friends)) + count(friends)) / (2 * count(friends))) / 100.0
       END::DOUBLE AS friends_avg
FROM people GROUP BY age

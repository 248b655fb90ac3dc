SELECT * FROM (SELECT apn, sum(c)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS c FROM parcels GROUP BY ALL) GROUP BY apn HAVING sum(c) > 1) WHERE n_versions >= 2

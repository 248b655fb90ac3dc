SELECT 'sale' AS feed, document_number, sum(c)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS c FROM home_sales GROUP BY ALL) GROUP BY document_number HAVING sum(c) > 1
UNION ALL
SELECT 'refi' AS feed, document_number, sum(c)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS c FROM refinances GROUP BY ALL) GROUP BY document_number HAVING sum(c) > 1

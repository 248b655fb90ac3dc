SELECT count(*) AS n FROM ratings

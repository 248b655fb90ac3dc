WITH t AS (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word
           FROM documents WHERE text IS NOT NULL)
SELECT lower(word) AS word, count(*) AS n FROM t WHERE word <> '' GROUP BY lower(word)

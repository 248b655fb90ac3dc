WITH t AS (SELECT unnest(regexp_split_to_array(replace(text, chr(13) || chr(10), chr(10)), '[ \n]')) AS word
           FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word

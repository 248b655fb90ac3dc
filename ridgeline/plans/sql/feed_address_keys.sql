WITH sfx AS (SELECT upper(street_type_c1) AS k, min(std_street_type_c1) AS s FROM street_suffixes GROUP BY 1),
s_t AS (
  SELECT f.*, regexp_replace(coalesce(CAST(street_number AS VARCHAR), ''), '^0+', '') AS _num, coalesce(sfx.s, trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g'))) AS _type
  FROM (SELECT document_number, street_number, direction_one, street, street_type, direction_two, suite, city, state, zip, sale_date, recorded_date, sale_price, deed_type FROM home_sales) f LEFT JOIN sfx ON sfx.k = upper(trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')))),
s_k AS (
  SELECT 'sale' AS feed, *,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS fullk,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', CASE WHEN regexp_full_match(_num, '[0-9]+[A-Za-z]') THEN left(_num, length(_num) - 1) ELSE _num END, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS alt,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS no_suite,
    CASE WHEN regexp_full_match(coalesce(CAST(zip AS VARCHAR), ''), '[0-9]{1,4}') THEN lpad(coalesce(CAST(zip AS VARCHAR), ''), 5, '0') ELSE coalesce(CAST(zip AS VARCHAR), '') END AS zipk
  FROM s_t),
s_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullk, zipk ORDER BY document_number ASC NULLS FIRST, street_number ASC NULLS FIRST, direction_one ASC NULLS FIRST, street ASC NULLS FIRST, street_type ASC NULLS FIRST, direction_two ASC NULLS FIRST, suite ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST, sale_date ASC NULLS FIRST, recorded_date ASC NULLS FIRST, sale_price ASC NULLS FIRST, deed_type ASC NULLS FIRST) AS _rn
                 FROM s_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1),
r_t AS (
  SELECT f.*, regexp_replace(coalesce(CAST(street_number AS VARCHAR), ''), '^0+', '') AS _num, coalesce(sfx.s, trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g'))) AS _type
  FROM (SELECT document_number, street_number, direction_one, street, street_type, direction_two, suite, city, state, zip, loan_date, recorded_date, loan_amount, lender_name, loan_type FROM refinances) f LEFT JOIN sfx ON sfx.k = upper(trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')))),
r_k AS (
  SELECT 'refi' AS feed, *,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS fullk,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', CASE WHEN regexp_full_match(_num, '[0-9]+[A-Za-z]') THEN left(_num, length(_num) - 1) ELSE _num END, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS alt,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS no_suite,
    CASE WHEN regexp_full_match(coalesce(CAST(zip AS VARCHAR), ''), '[0-9]{1,4}') THEN lpad(coalesce(CAST(zip AS VARCHAR), ''), 5, '0') ELSE coalesce(CAST(zip AS VARCHAR), '') END AS zipk
  FROM r_t),
r_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullk, zipk ORDER BY document_number ASC NULLS FIRST, street_number ASC NULLS FIRST, direction_one ASC NULLS FIRST, street ASC NULLS FIRST, street_type ASC NULLS FIRST, direction_two ASC NULLS FIRST, suite ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST, loan_date ASC NULLS FIRST, recorded_date ASC NULLS FIRST, loan_amount ASC NULLS FIRST, lender_name ASC NULLS FIRST, loan_type ASC NULLS FIRST) AS _rn
                 FROM r_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1)
SELECT feed, document_number, fullk AS "full", alt, no_suite, zipk AS zip FROM s_k
UNION ALL
SELECT feed, document_number, fullk AS "full", alt, no_suite, zipk AS zip FROM r_k

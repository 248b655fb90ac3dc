WITH sfx AS (SELECT upper(street_type_c1) AS k, min(std_street_type_c1) AS s FROM street_suffixes GROUP BY 1),
s_t AS (
  SELECT f.*, regexp_replace(coalesce(CAST(street_number AS VARCHAR), ''), '^0+', '') AS _num, coalesce(sfx.s, trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g'))) AS _type
  FROM (SELECT street_number, direction_one, street, street_type, direction_two, suite, city, state, zip FROM home_sales) f LEFT JOIN sfx ON sfx.k = upper(trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')))),
s_k AS (
  SELECT 'sale' AS feed, *,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS fullk,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', CASE WHEN regexp_full_match(_num, '[0-9]+[A-Za-z]') THEN left(_num, length(_num) - 1) ELSE _num END, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS alt,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS no_suite,
    CASE WHEN regexp_full_match(coalesce(CAST(zip AS VARCHAR), ''), '[0-9]{1,4}') THEN lpad(coalesce(CAST(zip AS VARCHAR), ''), 5, '0') ELSE coalesce(CAST(zip AS VARCHAR), '') END AS zipk
  FROM s_t),
s_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullk, zipk ORDER BY street_number ASC NULLS FIRST, direction_one ASC NULLS FIRST, street ASC NULLS FIRST, street_type ASC NULLS FIRST, direction_two ASC NULLS FIRST, suite ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST) AS _rn
                 FROM s_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1),
r_t AS (
  SELECT f.*, regexp_replace(coalesce(CAST(street_number AS VARCHAR), ''), '^0+', '') AS _num, coalesce(sfx.s, trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g'))) AS _type
  FROM (SELECT street_number, direction_one, street, street_type, direction_two, suite, city, state, zip FROM refinances) f LEFT JOIN sfx ON sfx.k = upper(trim(regexp_replace(regexp_replace(coalesce(CAST(f.street_type AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')))),
r_k AS (
  SELECT 'refi' AS feed, *,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS fullk,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', CASE WHEN regexp_full_match(_num, '[0-9]+[A-Za-z]') THEN left(_num, length(_num) - 1) ELSE _num END, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''), coalesce(CAST(suite AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS alt,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', _num, coalesce(CAST(direction_one AS VARCHAR), ''), coalesce(CAST(street AS VARCHAR), ''), _type, coalesce(CAST(direction_two AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS no_suite,
    CASE WHEN regexp_full_match(coalesce(CAST(zip AS VARCHAR), ''), '[0-9]{1,4}') THEN lpad(coalesce(CAST(zip AS VARCHAR), ''), 5, '0') ELSE coalesce(CAST(zip AS VARCHAR), '') END AS zipk
  FROM r_t),
r_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullk, zipk ORDER BY street_number ASC NULLS FIRST, direction_one ASC NULLS FIRST, street ASC NULLS FIRST, street_type ASC NULLS FIRST, direction_two ASC NULLS FIRST, suite ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST) AS _rn
                 FROM r_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1),
p_t AS (
  SELECT p.*, coalesce(sfx.s, trim(regexp_replace(regexp_replace(coalesce(CAST(p.situs_mode AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g'))) AS _type
  FROM parcels p LEFT JOIN sfx ON sfx.k = upper(trim(regexp_replace(regexp_replace(coalesce(CAST(p.situs_mode AS VARCHAR), ''), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')))),
p_k AS (
  SELECT *,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', coalesce(CAST(situs_house_number AS VARCHAR), ''), coalesce(CAST(situs_direction AS VARCHAR), ''), coalesce(CAST(situs_street_name AS VARCHAR), ''), _type, coalesce(CAST(situs_quadrant AS VARCHAR), ''), coalesce(CAST(situs_unit_number AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS fullk,
    trim(regexp_replace(regexp_replace(upper(concat_ws(' ', coalesce(CAST(situs_house_number AS VARCHAR), ''), coalesce(CAST(situs_direction AS VARCHAR), ''), coalesce(CAST(situs_street_name AS VARCHAR), ''), _type, coalesce(CAST(situs_quadrant AS VARCHAR), ''))), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS no_suite,
    coalesce(situs_street_address, '') AS raw,
    CASE WHEN regexp_full_match(coalesce(CAST(zip5 AS VARCHAR), ''), '[0-9]{1,4}') THEN lpad(coalesce(CAST(zip5 AS VARCHAR), ''), 5, '0') ELSE coalesce(CAST(zip5 AS VARCHAR), '') END AS zipk
  FROM p_t),
p_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fullk, zipk ORDER BY apn ASC NULLS FIRST, land_use_code ASC NULLS FIRST, property_indicator_code ASC NULLS FIRST, situs_house_number ASC NULLS FIRST, situs_house_number_suffix ASC NULLS FIRST, situs_house_number_2 ASC NULLS FIRST, situs_direction ASC NULLS FIRST, situs_street_name ASC NULLS FIRST, situs_mode ASC NULLS FIRST, situs_quadrant ASC NULLS FIRST, situs_unit_number ASC NULLS FIRST, situs_street_address ASC NULLS FIRST, situs_city ASC NULLS FIRST, situs_state ASC NULLS FIRST, situs_zip_code ASC NULLS FIRST, zip5 ASC NULLS FIRST, situs_county ASC NULLS FIRST) AS _rn
                 FROM p_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1),
t_all AS (SELECT feed, fullk, alt, no_suite, zipk FROM s_kept
          UNION ALL SELECT feed, fullk, alt, no_suite, zipk FROM r_kept),
e AS (
  SELECT t.*, p.apn, p.fullk AS parcel_full, p.raw AS parcel_raw, CASE WHEN p.fullk IS NULL THEN 'none' WHEN t.fullk = p.fullk THEN 'full_full' WHEN t.alt = p.fullk THEN 'alt_full'
              WHEN t.fullk = p.raw THEN 'full_raw' WHEN t.alt = p.raw THEN 'alt_raw' ELSE 'no_suite_raw' END AS rule
  FROM t_all t LEFT JOIN p_kept p ON t.zipk = p.zipk AND (t.fullk = p.fullk OR t.alt = p.fullk OR t.fullk = p.raw OR t.alt = p.raw OR t.no_suite = p.raw))
SELECT feed, fullk AS "full", alt, no_suite, zipk AS zip, apn, parcel_full, parcel_raw FROM e

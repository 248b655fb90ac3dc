WITH sfx AS (SELECT upper(street_type_c1) AS k, min(std_street_type_c1) AS s FROM street_suffixes GROUP BY 1),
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
                 FROM p_k WHERE fullk <> '' AND zipk <> '') WHERE _rn = 1)
SELECT apn, fullk AS "full", no_suite, raw, zipk AS zip FROM p_k

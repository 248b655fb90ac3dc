-- Secondary unit designators of USPS Publication 28, Appendix C2: name and abbreviation.
WITH units(name, abbr) AS (VALUES
  ('APARTMENT', 'APT'),
  ('BASEMENT', 'BSMT'),
  ('BUILDING', 'BLDG'),
  ('DEPARTMENT', 'DEPT'),
  ('FLOOR', 'FL'),
  ('FRONT', 'FRNT'),
  ('HANGER', 'HNGR'),
  ('KEY', 'KEY'),
  ('LOBBY', 'LBBY'),
  ('LOT', 'LOT'),
  ('LOWER', 'LOWR'),
  ('OFFICE', 'OFC'),
  ('PENTHOUSE', 'PH'),
  ('PIER', 'PIER'),
  ('REAR', 'REAR'),
  ('ROOM', 'RM'),
  ('SIDE', 'SIDE'),
  ('SLIP', 'SLIP'),
  ('SPACE', 'SPC'),
  ('STOP', 'STOP'),
  ('SUITE', 'STE'),
  ('TRAILER', 'TRLR'),
  ('UNIT', 'UNIT'),
  ('UPPER', 'UPPR')),
f AS (SELECT row_number() OVER () AS rid, * FROM (SELECT 'sale' AS feed, document_number, state, suite FROM home_sales UNION ALL SELECT 'refi', document_number, state, suite FROM refinances)),
w AS (
  SELECT rid, generate_subscripts(words, 1) AS pos, unnest(words) AS word
  FROM (SELECT rid, string_split(trim(regexp_replace(regexp_replace(upper(suite), '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')), ' ') AS words FROM f WHERE suite IS NOT NULL)),
r AS (
  SELECT w.rid, string_agg(coalesce(units.abbr, w.word), ' ' ORDER BY w.pos) AS rewritten
  FROM w LEFT JOIN units ON units.name = w.word GROUP BY w.rid)
SELECT f.feed, f.document_number, f.suite, trim(regexp_replace(regexp_replace(r.rewritten, '[^A-Za-z0-9 ]+', '', 'g'), '\s+', ' ', 'g')) AS suite_std
FROM f LEFT JOIN r ON r.rid = f.rid

WITH pts AS (
  SELECT ((event_id * 37) % 401 - 200)::DOUBLE / 100 AS x,
         (8 * ((event_id * 37) % 401 - 200) + floor(value) - 50)::DOUBLE / 1000 AS label
  FROM events WHERE value IS NOT NULL),
s AS (SELECT corr(x, label) AS r, stddev_pop(x) AS sx, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my FROM pts),
w AS (SELECT sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx AS slope, mx, my FROM s)
SELECT slope, my - slope * mx AS intercept FROM w

WITH daily AS (
  SELECT station_id, obs_date, measure_type, avg(DISTINCT CAST(reading AS DOUBLE)) AS v
  FROM weather_readings
  WHERE reading IS NOT NULL AND NOT isnan(reading) AND coalesce(q_flag, '') = '' AND measure_type IN ('TMAX', 'TMIN', 'PRCP')
  GROUP BY ALL)
SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month,
  avg(v) FILTER (measure_type = 'TMAX') * 0.1 * 9 / 5 + 32 AS mean_high_f,
  avg(v) FILTER (measure_type = 'TMIN') * 0.1 * 9 / 5 + 32 AS mean_low_f,
  sum(v) FILTER (measure_type = 'PRCP') * 0.1 AS precipitation_mm
FROM daily GROUP BY 1, 2

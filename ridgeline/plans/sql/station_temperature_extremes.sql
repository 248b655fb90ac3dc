SELECT station_id,
       round(min(CASE WHEN measure_type = 'TMIN' THEN reading END)::DOUBLE * 0.1 * 9.0 / 5.0 + 32.0, 2) AS min_tmin_f,
       round(max(CASE WHEN measure_type = 'TMAX' THEN reading END)::DOUBLE * 0.1 * 9.0 / 5.0 + 32.0, 2) AS max_tmax_f,
       count(*) AS n_rows
FROM weather_readings GROUP BY station_id

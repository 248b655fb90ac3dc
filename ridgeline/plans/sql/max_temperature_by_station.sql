SELECT station_id, round(max(reading)::DOUBLE * 0.1 * 9.0 / 5.0 + 32.0, 2) AS temp_f
FROM weather_readings WHERE measure_type = 'TMAX' AND reading IS NOT NULL GROUP BY station_id

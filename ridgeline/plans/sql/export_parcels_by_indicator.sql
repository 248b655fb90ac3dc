SELECT property_indicator_code, count(*) AS n FROM parcels WHERE property_indicator_code IN (10, 20, 30, 40, 90) GROUP BY 1

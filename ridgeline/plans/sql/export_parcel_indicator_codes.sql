SELECT DISTINCT property_indicator_code FROM parcels WHERE property_indicator_code IS NOT NULL

SELECT apn, coalesce(regexp_replace(apn, '[^A-Za-z0-9]', '', 'g'), '') AS apn_clean FROM parcels

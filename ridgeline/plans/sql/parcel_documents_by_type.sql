WITH p AS (SELECT DISTINCT regexp_replace(apn, '[^A-Za-z0-9]', '', 'g') AS apn_clean FROM parcels),
r AS (SELECT *, regexp_replace(apn_formatted, '[^A-Za-z0-9]', '', 'g') AS apn_clean FROM recorder_records)
SELECT r.apn_clean, r.document_type, count(*) AS n, min(recorded_on) AS first_recorded, max(recorded_on) AS last_recorded
FROM r WHERE r.apn_clean IN (SELECT apn_clean FROM p) GROUP BY r.apn_clean, r.document_type

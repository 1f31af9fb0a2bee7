-- Past load runs per source path, and whether the path is still in landing.
SELECT SOURCE, count(*) AS loads, count(DISTINCT TRANS_ID) AS runs,
       min(DATE_CREATED) AS first_loaded, max(DATE_CREATED) AS last_loaded,
       SOURCE IN (SELECT path FROM landing_files) AS present
FROM load_audit GROUP BY SOURCE

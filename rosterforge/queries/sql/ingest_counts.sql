SELECT load_run_id, source_vendor,
    count(*) AS stored_rows,
    count(DISTINCT (load_run_id, source_vendor, source_file, source_row)) AS records,
    count(DISTINCT (load_run_id, source_vendor, source_file)) AS files
FROM raw_staging
GROUP BY CUBE (load_run_id, source_vendor)

SELECT max(load_run_id) AS load_run_id FROM raw_staging

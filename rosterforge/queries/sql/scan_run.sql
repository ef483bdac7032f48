SELECT * FROM raw_staging WHERE load_run_id = (SELECT max(load_run_id) FROM raw_staging)

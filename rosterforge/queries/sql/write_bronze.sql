SELECT * FROM raw_staging

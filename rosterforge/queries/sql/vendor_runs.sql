-- The runs in which each vendor has rows, with their neighbours.
SELECT *,
    row_number() OVER runs AS run_no,
    lag(load_run_id) OVER runs AS previous_run_id,
    lead(load_run_id) OVER runs AS next_run_id
FROM (SELECT DISTINCT source_vendor, load_run_id FROM raw_staging)
WINDOW runs AS (PARTITION BY source_vendor ORDER BY load_run_id)

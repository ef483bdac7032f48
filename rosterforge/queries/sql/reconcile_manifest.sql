WITH files AS (
    SELECT load_run_id, source_vendor, source_file, status, row_count_read,
        count(source_row) AS stored_rows, count(DISTINCT source_row) AS records
    FROM manifest_entries
    FULL JOIN raw_staging USING (load_run_id, source_vendor, source_file)
    GROUP BY ALL
)
SELECT * EXCLUDE (status), CASE
    WHEN status IS NULL THEN 'unlisted'
    WHEN status <> 'success' AND stored_rows > 0 THEN 'failed_but_loaded'
    WHEN status <> 'success' THEN 'failed'
    WHEN records < row_count_read THEN 'short'
    WHEN records > row_count_read THEN 'over'
    WHEN stored_rows > records THEN 'repeated'
    ELSE 'ok'
END AS verdict
FROM files

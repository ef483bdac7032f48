-- uses: records
SELECT load_run_id, source_vendor, count(*) AS rows_written FROM records GROUP BY ALL

-- uses: records
SELECT source_vendor, record_hash_raw,
    min(load_run_id) AS first_run_id,
    arg_min(source_file, lineage_no) AS first_file,
    arg_min(source_row, lineage_no) AS first_row,
    max(load_run_id) AS last_run_id,
    count(DISTINCT load_run_id) AS run_count
FROM records
GROUP BY ALL

-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, first_name_raw, last_name_raw, first_name_norm,
    last_name_norm
FROM normalized

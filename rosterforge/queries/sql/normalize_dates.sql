-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, dob_raw, dob_norm FROM normalized

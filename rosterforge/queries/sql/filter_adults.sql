-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, dob_raw, dob_norm,
    (dob_norm > DATE '2007-01-01') IS NOT TRUE AS is_kept
FROM normalized

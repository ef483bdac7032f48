-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, relationship_raw, relationship_norm
FROM normalized

-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, is_active_raw, is_active,
    is_active IS NOT FALSE AS is_kept
FROM normalized

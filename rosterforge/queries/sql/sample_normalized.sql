-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, first_name_raw, first_name_norm, relationship_raw,
    relationship_norm
FROM normalized
WHERE source_vendor = 'medical_provider_a'
QUALIFY row_number() OVER (PARTITION BY load_run_id ORDER BY lineage_no) <= 3

-- uses: judged accepted
SELECT load_run_id, source_vendor, source_file, source_row, member_id_canonical,
    row_number() OVER (PARTITION BY load_run_id, member_id_canonical ORDER BY lineage_no) AS trace_no,
    outcome,
    raw_payload_json IS NOT NULL AS has_payload,
    sha256 AS file_sha256,
    status AS file_status,
    (has_payload AND status = 'success') IS TRUE AS fully_traced
FROM judged
SEMI JOIN accepted USING (load_run_id, member_id_canonical)
LEFT JOIN raw_staging_payload USING (load_run_id, source_vendor, source_file, source_row)
LEFT JOIN manifest_entries USING (load_run_id, source_vendor, source_file)

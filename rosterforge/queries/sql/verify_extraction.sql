-- uses: records payload_documents
SELECT load_run_id, source_vendor, source_file, source_row,
    json_extract_string(document, '$.name.first') AS payload_first_name,
    first_name_raw,
    payload_first_name IS NOT DISTINCT FROM first_name_raw AS is_match
FROM records
JOIN payload_documents USING (load_run_id, source_vendor, source_file, source_row, record_hash_raw)
WHERE source_vendor = 'medical_provider_c'

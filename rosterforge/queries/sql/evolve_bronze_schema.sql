-- uses: records
SELECT load_run_id, source_vendor, source_file, source_row,
    json_extract_string(try_cast(extra_payload AS json), '$."contact pref"') AS contact_pref_raw,
    coalesce(json_exists(try_cast(extra_payload AS json), '$."contact pref"'), false) AS was_sent
FROM records

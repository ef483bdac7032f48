-- uses: judged
SELECT load_run_id, source_vendor, source_file, source_row, outcome AS reason, subscriber_id_raw,
    person_id_raw,
    first_name_raw, last_name_raw, dob_raw, raw_payload_json
FROM judged
LEFT JOIN raw_staging_payload USING (load_run_id, source_vendor, source_file, source_row)
WHERE outcome <> 'ACCEPTED'

-- uses: records payload_documents
WITH cells AS (
    SELECT load_run_id, source_vendor, source_file, source_row, document, file_format, column_name, old_value
    FROM (
        FROM payload_documents
        JOIN feed_specs USING (source_vendor)
        LEFT JOIN records USING (load_run_id, source_vendor, source_file, source_row)
    ) UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (
        group_id_raw, subscriber_id_raw, person_id_raw, dependent_seq_raw, ssn_hash_raw, first_name_raw,
        last_name_raw, dob_raw, relationship_raw, address_line1, city, state, zip, plan_id, plan_tier,
        is_active_raw
    ))
), candidates AS (
    SELECT cells.*,
        json_extract_string(document, '$.' || source_column) AS mapped,
        json_extract_string(document, '$.' || column_name) AS own,
        json_extract_string(document, ['dob_year', 'dob_month', 'dob_day']) AS dob,
        json_extract_string(document, ['postal_code', '$.address.postal_code']) AS zips,
        json_extract_string(document, ['employer_no', '$.employer.id']) AS employers
    FROM cells
    LEFT JOIN column_mappings AS m ON m.source_vendor = cells.source_vendor AND canonical_column = column_name
)
SELECT load_run_id, source_vendor, source_file, source_row, column_name, old_value, coalesce(
    mapped,
    CASE WHEN column_name = 'dob_raw' AND file_format = 'jsonl' THEN dob[1]
        || '-' || repeat('0', 2 - length(dob[2])) || dob[2]
        || '-' || repeat('0', 2 - length(dob[3])) || dob[3]
    END,
    own,
    CASE column_name
        WHEN 'zip' THEN coalesce(zips[1], zips[2])
        WHEN 'group_id_raw' THEN coalesce(employers[1], employers[2])
    END
) AS new_value
FROM candidates
WHERE old_value IS DISTINCT FROM new_value

-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, column_name,
    CASE
        WHEN regexp_full_match(coalesce(raw_value, ''), '[\s\pZ\x0B\x85]*') THEN 'MISSING_REQUIRED'
        WHEN column_name = 'dob_raw' AND dob_norm IS NULL THEN 'INVALID_DOB'
        WHEN column_name = 'relationship_raw' AND relationship_norm NOT IN ('employee', 'spouse', 'dependent')
            THEN 'UNKNOWN_RELATIONSHIP'
    END AS problem,
    raw_value
FROM normalized UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (first_name_raw, last_name_raw, dob_raw, relationship_raw, subscriber_id_raw)
)
WHERE problem IS NOT NULL

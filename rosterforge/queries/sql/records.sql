-- Each record once, with its number of stored rows, its content, and stripped forms of some values.
SELECT
    *,
    [group_id_raw, subscriber_id_raw, person_id_raw, dependent_seq_raw, ssn_hash_raw, first_name_raw,
        last_name_raw, dob_raw, relationship_raw, address_line1, city, state, zip, plan_type, provider,
        plan_id, plan_tier, is_active_raw] AS content,
    row_number() OVER (ORDER BY load_run_id, source_vendor, source_file, source_row) AS lineage_no,
    regexp_replace(COLUMNS('.*_raw$|address_line1'), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
        AS "stripped_\0"
FROM (SELECT *, count(*) AS copies FROM raw_staging GROUP BY ALL)

-- uses: records
WITH counts AS (
    SELECT source_vendor, column_name, value, count(*) AS n
    FROM records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        group_id_raw, subscriber_id_raw, person_id_raw, dependent_seq_raw, ssn_hash_raw, first_name_raw,
        last_name_raw, dob_raw, relationship_raw, address_line1, city, state, zip, plan_type, provider,
        plan_id,
        plan_tier, is_active_raw
    ))
    GROUP BY ALL
)
SELECT source_vendor, column_name,
    sum(n)::bigint AS records,
    sum(if(value IS NULL, n, 0))::bigint AS null_values,
    sum(if(regexp_full_match(value, '[\s\pZ\x0B\x85]*'), n, 0))::bigint AS blank_values,
    count(value) AS distinct_values,
    max(length(value))::int AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY ALL

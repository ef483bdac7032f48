-- uses: normalized
-- Each record with its outcome under the eligibility rules.
WITH screened AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY load_run_id, content ORDER BY lineage_no) > 1
            THEN 'DUPLICATE_RECORD'
        WHEN ('' NOT IN (stripped_first_name_raw, stripped_last_name_raw, stripped_dob_raw,
            stripped_relationship_raw, stripped_subscriber_id_raw)) IS NOT TRUE THEN 'MISSING_REQUIRED'
        WHEN dob_norm IS NULL THEN 'INVALID_DOB'
        WHEN relationship_norm NOT IN ('employee', 'spouse', 'dependent') THEN 'UNKNOWN_RELATIONSHIP'
        WHEN NOT is_active THEN 'INACTIVE'
        WHEN dob_norm > DATE '2007-01-01' THEN 'UNDER_18'
    END AS fault
    FROM normalized
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY load_run_id, member_id_canonical, plan_type, fault ORDER BY lineage_no
    ) AS plan_no
    FROM screened
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN plan_no > 1 THEN 'PLAN_CONFLICT'
    WHEN bool_or(fault IS NULL AND plan_type = 'medical') OVER (PARTITION BY load_run_id, member_id_canonical)
        THEN 'ACCEPTED'
    ELSE 'NO_MEDICAL'
END AS outcome
FROM ranked

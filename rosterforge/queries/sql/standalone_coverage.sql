-- uses: judged accepted
SELECT *,
    coalesce((
        SELECT arg_min(outcome, lineage_no) FROM judged AS j
        WHERE j.member_id_canonical = s.member_id_canonical AND j.load_run_id = s.load_run_id
            AND plan_type = 'medical'
    ), 'NO_RECORD') AS cause,
    (
        SELECT max(a.load_run_id) FROM accepted AS a
        WHERE a.member_id_canonical = s.member_id_canonical AND a.load_run_id < s.load_run_id
            AND plan_type = 'medical'
    ) AS last_medical_run_id
FROM (
    SELECT load_run_id, member_id_canonical, string_agg(plan_type, ',' ORDER BY plan_type) AS plan_types
    FROM judged
    WHERE outcome = 'NO_MEDICAL'
    GROUP BY ALL
) AS s

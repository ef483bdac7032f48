-- uses: unify_members
SELECT *,
    min(load_run_id) OVER (PARTITION BY member_id_canonical) AS first_run_id,
    load_run_id = (SELECT max(load_run_id) FROM raw_staging) AS is_current
FROM unify_members
QUALIFY load_run_id = max(load_run_id) OVER (PARTITION BY member_id_canonical)

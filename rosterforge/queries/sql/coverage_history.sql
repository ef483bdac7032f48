-- uses: accepted vendor_runs
SELECT member_id_canonical, source_vendor, plan_type, min(load_run_id) AS first_run_id,
    max(load_run_id) AS last_run_id, plan_id, plan_tier, count(*) AS run_count,
    last(next_run_id ORDER BY run_no) AS closed_by_run_id
FROM (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY member_id_canonical, source_vendor, plan_type, plan_id, plan_tier ORDER BY run_no
    ) AS span
    FROM accepted
    JOIN vendor_runs USING (source_vendor, load_run_id)
)
GROUP BY member_id_canonical, source_vendor, plan_type, plan_id, plan_tier, span

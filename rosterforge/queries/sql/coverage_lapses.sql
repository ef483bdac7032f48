-- uses: accepted vendor_runs
SELECT held.member_id_canonical, held.plan_type, runs.next_run_id AS lapsed_in_run_id,
    min(later.load_run_id) AS resumed_in_run_id, held.source_vendor AS vendor_before,
    arg_min(later.source_vendor, later.load_run_id) AS vendor_after
FROM accepted AS held
JOIN vendor_runs AS runs USING (source_vendor, load_run_id)
JOIN accepted AS later
    ON later.member_id_canonical = held.member_id_canonical
    AND later.plan_type = held.plan_type
    AND later.load_run_id > held.load_run_id
GROUP BY ALL
HAVING lapsed_in_run_id < resumed_in_run_id

-- uses: accepted
SELECT load_run_id,
    (4 - bit_count(grouping(plan_type, provider, plan_id, plan_tier)))::int AS depth,
    plan_type, provider, plan_id, plan_tier,
    count(*) AS coverages,
    count(DISTINCT member_id_canonical) AS members,
    count(DISTINCT member_id_canonical) FILTER (relationship_norm = 'employee') AS employees
FROM accepted
GROUP BY load_run_id, ROLLUP (plan_type, provider, plan_id, plan_tier)

-- uses: judged
SELECT load_run_id, member_id_canonical, plan_type,
    count(*) AS candidates,
    count(DISTINCT source_vendor) AS vendor_count,
    count(DISTINCT [provider, plan_id, plan_tier]) AS plan_count,
    first(source_vendor ORDER BY lineage_no) AS kept_vendor,
    first(source_file ORDER BY lineage_no) AS kept_file,
    first(source_row ORDER BY lineage_no) AS kept_row,
    first(plan_id ORDER BY lineage_no) AS kept_plan_id
FROM judged
WHERE outcome IN ('ACCEPTED', 'NO_MEDICAL', 'PLAN_CONFLICT')
GROUP BY ALL
HAVING bool_or(outcome = 'PLAN_CONFLICT')

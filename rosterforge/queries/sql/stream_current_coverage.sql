-- uses: normalized
SELECT member_id_canonical, plan_type, load_run_id, source_vendor, source_file, source_row, provider, plan_id,
    plan_tier, is_active
FROM normalized
WHERE has_member
QUALIFY row_number() OVER (
    PARTITION BY member_id_canonical, plan_type ORDER BY load_run_id DESC, lineage_no
) = 1

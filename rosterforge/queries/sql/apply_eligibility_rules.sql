-- uses: judged
SELECT load_run_id, source_vendor, source_file, source_row, member_id_canonical, plan_type, outcome
FROM judged

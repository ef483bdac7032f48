-- uses: accepted
SELECT member_id_canonical, m.family_id, m.relationship_norm AS relationship,
    m.stripped_first_name_raw AS first_name, m.stripped_last_name_raw AS last_name, m.dob_norm AS dob,
    m.address_line1, m.city, m.state, m.zip,
    m.provider AS medical_provider, m.plan_id AS medical_plan_id, m.plan_tier AS medical_plan_tier,
    d.provider AS dental_provider, d.plan_id AS dental_plan_id, d.plan_tier AS dental_plan_tier,
    v.provider AS vision_provider, v.plan_id AS vision_plan_id, v.plan_tier AS vision_plan_tier,
    source_lineage, load_run_id
FROM (FROM accepted WHERE plan_type = 'medical') AS m
LEFT JOIN (FROM accepted WHERE plan_type = 'dental') AS d USING (load_run_id, member_id_canonical)
LEFT JOIN (FROM accepted WHERE plan_type = 'vision') AS v USING (load_run_id, member_id_canonical)
JOIN (
    SELECT load_run_id, member_id_canonical,
        array_to_string(list_sort(list(concat_ws(':', source_vendor, source_file, source_row))), ';')
            AS source_lineage
    FROM accepted
    GROUP BY ALL
) USING (load_run_id, member_id_canonical)

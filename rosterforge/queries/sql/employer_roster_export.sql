-- uses: employed_members
SELECT load_run_id, employer,
    row_number() OVER (
        roster ORDER BY
            family_id, list_position(['employee', 'spouse', 'dependent'], relationship), dob,
            member_id_canonical
    ) AS line_no,
    dense_rank() OVER (roster ORDER BY family_id) AS family_no,
    count(*) OVER roster AS roster_size,
    member_id_canonical, family_id, relationship, first_name, last_name, dob, medical_plan_id, dental_plan_id,
    vision_plan_id
FROM employed_members
WHERE employer IS NOT NULL
WINDOW roster AS (PARTITION BY load_run_id, employer)

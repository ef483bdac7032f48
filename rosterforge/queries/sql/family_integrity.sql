-- uses: unify_members
WITH families AS (
    SELECT load_run_id, family_id, count(*) AS members,
        count(*) FILTER (relationship = 'employee') AS employees,
        count(*) FILTER (relationship = 'spouse') AS spouses,
        min(dob) FILTER (relationship = 'dependent') <= min(dob) FILTER (relationship = 'employee') AS too_old
    FROM unify_members
    GROUP BY ALL
)
SELECT load_run_id, family_id, problem, members, employees, spouses
FROM families, LATERAL (VALUES
    ('no_employee', employees = 0), ('many_employees', employees > 1), ('many_spouses', spouses > 1),
    ('dependent_not_younger', too_old)
) AS checks(problem, applies)
WHERE applies

-- uses: employed_members
SELECT load_run_id, employer,
    count(*) AS members,
    count(*) FILTER (relationship = 'employee') AS employees,
    count(*) FILTER (relationship = 'spouse') AS spouses,
    count(*) FILTER (relationship = 'dependent') AS dependents,
    count(DISTINCT family_id) AS families,
    count(dental_provider) AS with_dental,
    count(vision_provider) AS with_vision,
    median(2024 - year(dob - 1))::double AS median_age
FROM employed_members
GROUP BY ALL

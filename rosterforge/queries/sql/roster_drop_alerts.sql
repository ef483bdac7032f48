-- uses: records vendor_runs
WITH people AS (
    SELECT source_vendor, upper(stripped_group_id_raw) AS employer, person_id_raw, list(load_run_id) AS runs
    FROM records
    WHERE stripped_group_id_raw <> '' AND stripped_person_id_raw <> ''
    GROUP BY ALL
)
SELECT source_vendor, employer, load_run_id,
    count(*) FILTER (list_contains(runs, previous_run_id)) AS previous_persons,
    count(*) FILTER (list_contains(runs, load_run_id)) AS persons,
    count(*) FILTER (list_contains(runs, previous_run_id) AND NOT list_contains(runs, load_run_id))
        AS lost_persons
FROM vendor_runs
JOIN people USING (source_vendor)
GROUP BY ALL
HAVING lost_persons >= 3 AND 5 * lost_persons > previous_persons

-- uses: judged vendor_runs
WITH people AS (
    SELECT source_vendor, person_id_raw, load_run_id,
        if(bool_or(outcome = 'ACCEPTED'), 'ACCEPTED', arg_min(outcome, lineage_no)) AS outcome
    FROM judged
    WHERE stripped_person_id_raw <> ''
    GROUP BY 1, 2, 3
), histories AS (
    SELECT source_vendor, map_from_entries(list((load_run_id, outcome))) AS outcomes
    FROM people
    GROUP BY source_vendor, person_id_raw
)
SELECT source_vendor, load_run_id,
    coalesce(outcomes[previous_run_id], 'ABSENT') AS previous_outcome,
    coalesce(outcomes[load_run_id], 'ABSENT') AS outcome,
    count(*) AS persons
FROM vendor_runs
JOIN histories USING (source_vendor)
WHERE run_no > 1 AND (previous_outcome <> 'ABSENT' OR outcome <> 'ABSENT')
GROUP BY ALL

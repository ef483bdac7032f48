-- uses: normalized
WITH counts AS (
    SELECT source_vendor, load_run_id, count(*) AS total, count(dob_norm) AS dates,
        count(nullif(relationship_norm, 'OTHER')) AS rels, count(nullif(first_name_norm, 'nonenone')) AS names
    FROM normalized
    GROUP BY ALL
)
SELECT source_vendor, load_run_id, total,
    100 * dates / total AS date_success_pct,
    100 * rels / total AS known_rel_pct,
    100 * names / total AS name_success_pct,
    lag(load_run_id) OVER runs AS previous_run_id,
    coalesce(20 * greatest(
        lag(dates) OVER runs * total - dates * lag(total) OVER runs,
        lag(rels) OVER runs * total - rels * lag(total) OVER runs,
        lag(names) OVER runs * total - names * lag(total) OVER runs
    ) > total * lag(total) OVER runs, false) AS alert
FROM counts
WINDOW runs AS (PARTITION BY source_vendor ORDER BY load_run_id)

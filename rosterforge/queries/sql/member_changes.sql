-- uses: unify_members
WITH runs AS (
    SELECT load_run_id, lag(load_run_id) OVER (ORDER BY load_run_id) AS previous_run_id
    FROM (SELECT DISTINCT load_run_id FROM raw_staging)
    QUALIFY previous_run_id IS NOT NULL
), cells AS (
    FROM (SELECT * EXCLUDE (source_lineage) REPLACE (dob::text AS dob) FROM unify_members)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (load_run_id, member_id_canonical))))
), earlier AS (
    SELECT runs.*, member_id_canonical, name, value
    FROM runs
    JOIN cells ON cells.load_run_id = previous_run_id
), later AS (FROM runs JOIN cells USING (load_run_id))
SELECT load_run_id, previous_run_id, member_id_canonical,
    CASE WHEN count(e.name) = 0 THEN 'added' WHEN count(l.name) = 0 THEN 'ended' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns
FROM earlier AS e
FULL JOIN later AS l USING (load_run_id, previous_run_id, member_id_canonical, name)
WHERE e.value IS DISTINCT FROM l.value
GROUP BY 1, 2, 3

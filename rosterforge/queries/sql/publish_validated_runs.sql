-- uses: reconcile_manifest unify_members
WITH keys AS (
    SELECT load_run_id, count(copies) AS records,
        count(*) FILTER (copies IS NULL OR raw_payload_json IS NULL) AS payload_faults
    FROM records
    FULL JOIN raw_staging_payload USING (load_run_id, source_vendor, source_file, source_row)
    GROUP BY ALL
), files AS (
    SELECT load_run_id,
        count(*) FILTER (verdict IN ('unlisted', 'failed_but_loaded', 'short', 'over')) AS file_faults
    FROM reconcile_manifest
    GROUP BY ALL
), checks AS (
    SELECT load_run_id, coalesce(records, 0) AS records, coalesce(payload_faults, 0) AS payload_faults,
        0::bigint AS silver_faults, coalesce(file_faults, 0) AS file_faults
    FROM keys FULL JOIN files USING (load_run_id)
), verdicts AS (
    SELECT *, records > 0 AND payload_faults + file_faults = 0 AS published FROM checks
)
SELECT *,
    (SELECT count(*) FROM unify_members AS u WHERE published AND u.load_run_id = v.load_run_id) AS members,
    max(if(published, load_run_id, NULL)) OVER (ORDER BY load_run_id) AS serving_run_id
FROM verdicts AS v

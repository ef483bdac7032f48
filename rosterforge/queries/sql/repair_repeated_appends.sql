-- uses: records
SELECT load_run_id, source_vendor,
    sum(copies)::bigint AS rows_before,
    count(*) AS rows_after,
    sum(copies - 1)::bigint AS rows_removed,
    count(DISTINCT source_file) FILTER (copies > 1) AS files_affected
FROM records
GROUP BY ALL

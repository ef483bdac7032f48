SELECT source_vendor,
    count(e.source_file) FILTER (modified_at <= coalesce(due_at, modified_at)) AS on_time_files,
    count(*) FILTER (modified_at > due_at) AS late_files,
    count(*) FILTER (l.source_file IS NULL) AS missing_files,
    count(*) FILTER (e.source_file IS NULL) AS unexpected_files,
    max((epoch_us(modified_at) - epoch_us(due_at)) // 1000000) FILTER (modified_at > due_at)
        AS max_late_seconds
FROM expected_files AS e
FULL JOIN landed_files AS l USING (source_file, source_vendor)
GROUP BY ALL

-- uses: records vendor_runs
WITH contents AS (
    SELECT source_vendor, list(DISTINCT load_run_id) AS runs FROM records GROUP BY source_vendor, content
), presence AS (
    SELECT vendor_runs.*, list_contains(runs, load_run_id) AS is_there,
        list_contains(runs, previous_run_id) IS TRUE AS was_there, list_min(runs) < load_run_id AS is_known
    FROM vendor_runs
    JOIN contents USING (source_vendor)
)
SELECT source_vendor, load_run_id, previous_run_id,
    count(*) FILTER (is_there AND NOT is_known) AS first_seen,
    count(*) FILTER (is_there AND is_known AND NOT was_there) AS returned,
    count(*) FILTER (is_there AND was_there) AS unchanged,
    count(*) FILTER (was_there AND NOT is_there) AS removed
FROM presence
GROUP BY ALL

-- uses: layer_counts
SELECT *,
    raw_rows > 0 AND raw_rows = payload_rows AND raw_rows = silver_rows AND raw_rows = joined_rows AS passed,
    load_run_id IS NOT DISTINCT FROM (SELECT max(load_run_id) FROM raw_staging) AS is_latest
FROM (
    SELECT load_run_id, sum(bronze_rows)::bigint AS raw_rows, sum(payload_rows)::bigint AS payload_rows,
        sum(silver_rows)::bigint AS silver_rows, sum(joined_rows)::bigint AS joined_rows
    FROM layer_counts
    GROUP BY ALL
)

-- uses: records
SELECT load_run_id, source_vendor,
    coalesce(sum(copies), 0)::bigint AS bronze_rows,
    count(copies) AS bronze_records,
    count(raw_payload_json) AS payload_rows,
    count(copies) AS silver_rows,
    coalesce(sum(copies) FILTER (raw_payload_json IS NOT NULL), 0)::bigint AS joined_rows
FROM records
FULL JOIN raw_staging_payload USING (load_run_id, source_vendor, source_file, source_row)
GROUP BY ALL

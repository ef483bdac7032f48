-- uses: records
SELECT load_run_id, source_vendor, source_file, source_row, r.ingested_at AS raw_at,
    p.ingested_at AS payload_at,
    CASE
        WHEN payload_at IS NULL THEN 'missing_payload'
        WHEN raw_at IS NULL THEN 'orphan_payload'
        WHEN payload_at BETWEEN raw_at - INTERVAL 1 HOUR AND raw_at + INTERVAL 1 HOUR THEN 'matched'
        ELSE 'late'
    END AS pairing
FROM records AS r
FULL JOIN raw_staging_payload AS p USING (load_run_id, source_vendor, source_file, source_row)

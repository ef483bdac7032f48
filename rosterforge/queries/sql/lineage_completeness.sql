-- uses: records
SELECT load_run_id, source_vendor, source_file,
    count(*) FILTER (r.copies IS NOT NULL AND p.raw_payload_json IS NOT NULL) AS matched,
    count(*) FILTER (p.raw_payload_json IS NULL) AS missing_payloads,
    count(*) FILTER (r.copies IS NULL) AS orphan_payloads,
    count(*) FILTER (r.record_hash_raw <> p.record_hash_raw) AS hash_mismatches,
    min(source_row) FILTER (
        r.copies IS NULL OR p.raw_payload_json IS NULL OR r.record_hash_raw <> p.record_hash_raw
    ) AS first_bad_row
FROM records AS r
FULL JOIN raw_staging_payload AS p USING (load_run_id, source_vendor, source_file, source_row)
GROUP BY ALL

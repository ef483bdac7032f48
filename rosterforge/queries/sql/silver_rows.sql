-- uses: normalized
-- The silver table without cleaned_at, which is the time of the job.
SELECT load_run_id, source_vendor, source_file, source_row, record_hash_raw, first_name_norm, last_name_norm,
    dob_norm, relationship_norm, plan_type, provider, first_name_raw, last_name_raw, dob_raw,
    relationship_raw,
    ingested_at
FROM normalized

SELECT source_file, source_vendor,
    octet_length(content) AS size_bytes,
    date_trunc('second', modified_at) AS modified_time,
    sha256(content) AS sha256,
    nullif(first(source_file) OVER (PARTITION BY content ORDER BY modified_at, source_file), source_file)
        AS copy_of,
    (
        SELECT max(load_run_id) FROM manifest_entries AS m
        WHERE status = 'success' AND m.sha256 = sha256(content)
    ) AS loaded_in_run
FROM landed_files

-- uses: normalized
WITH bronze AS (
    SELECT 'bronze' AS layer, count(*) AS rows_checked,
        count(*) - count(COLUMNS(
            '^(source_(vendor|file|row)|load_run_id|ingested_at|record_hash_raw|plan_type|provider)$'
        )) AS "not_null \0",
        count(*) FILTER (plan_type NOT IN ('medical', 'dental', 'vision')) AS "enum plan_type",
        count(*) - count(DISTINCT (load_run_id, source_vendor, source_file, source_row))
            AS "unique lineage_key"
    FROM raw_staging
), payload AS (
    SELECT 'payload' AS layer, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(source_.*|load_run_id|ingested_at|raw_payload_json)$')) AS "not_null \0",
        count(*) - count(DISTINCT (load_run_id, source_vendor, source_file, source_row))
            AS "unique lineage_key"
    FROM raw_staging_payload
), silver AS (
    SELECT 'silver' AS layer, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(first_name|last_name|dob)_norm$')) AS "not_null \0",
        count(*) FILTER (relationship_norm NOT IN ('employee', 'spouse', 'dependent'))
            AS "enum relationship_norm"
    FROM normalized
), layers AS (FROM bronze UNION ALL BY NAME FROM payload UNION ALL BY NAME FROM silver)
SELECT layer, split_part(name, ' ', 1) AS rule, split_part(name, ' ', 2) AS column_name, rows_checked,
    violations
FROM layers UNPIVOT (violations FOR name IN (COLUMNS(' ')))

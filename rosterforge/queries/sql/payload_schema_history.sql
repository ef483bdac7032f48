-- uses: payload_documents
WITH top_level AS (
    SELECT source_vendor, load_run_id, e.key, e.value, e.type FROM payload_documents, json_each(document) AS e
), fields AS (
    SELECT source_vendor, load_run_id, key AS field_name, type FROM top_level WHERE type <> 'OBJECT'
    UNION ALL
    SELECT source_vendor, load_run_id, t.key || '.' || e.key, e.type
    FROM top_level AS t, json_each(t.value) AS e
    WHERE t.type = 'OBJECT'
)
SELECT source_vendor, field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS payload_rows,
    min(load_run_id) AS first_run_id,
    max(load_run_id) AS last_run_id,
    bool_or([source_vendor, field_name] IN (SELECT [source_vendor, source_column] FROM column_mappings))
        AS is_mapped
FROM fields
GROUP BY 1, 2, 3

-- uses: normalized
WITH learned AS (
    FROM (
        FROM (SELECT source_vendor FROM feed_specs),
            (VALUES ('self', 'employee'), ('partner', 'spouse'), ('child', 'dependent'))
                AS t(code, relationship)
    )
    ANTI JOIN relationship_codes USING (source_vendor, code)
)
SELECT load_run_id, source_vendor, source_file, source_row, relationship_raw,
    relationship_norm AS old_relationship, relationship AS new_relationship
FROM normalized
JOIN learned USING (source_vendor)
WHERE code = lower(stripped_relationship_raw)

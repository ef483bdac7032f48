-- uses: normalized
SELECT source_vendor,
    count(*) AS total,
    count(dob_norm) AS parsed_dobs,
    count(*) FILTER (relationship_norm = 'OTHER') AS unknown_rels,
    count(*) - count(nullif(first_name_norm, 'nonenone')) AS failed_names,
    round(10000 * parsed_dobs / total) / 100 AS date_success_pct
FROM normalized
GROUP BY source_vendor

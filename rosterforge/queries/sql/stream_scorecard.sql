-- uses: normalized
SELECT source_vendor,
    to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start,
    sum(copies)::bigint AS total,
    sum(if(dob_norm IS NULL, 0, copies))::bigint AS parsed_dobs,
    sum(if(relationship_norm = 'OTHER', copies, 0))::bigint AS unknown_rels,
    sum(if(first_name_norm <> 'nonenone', 0, copies))::bigint AS failed_names,
    round(10000 * parsed_dobs / total) / 100 AS date_success_pct
FROM normalized
GROUP BY 1, 2

-- uses: normalized
SELECT source_vendor, relationship_raw, relationship_norm, count(*) AS record_count
FROM normalized
GROUP BY ALL

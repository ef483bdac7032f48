-- uses: normalized
SELECT source_vendor, is_active_raw, is_active, is_active IS NOT FALSE AS is_kept, count(*) AS record_count
FROM normalized
GROUP BY ALL

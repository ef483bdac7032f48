-- uses: normalized
SELECT source_vendor, dob_raw, dob_norm, count(*) AS record_count FROM normalized GROUP BY ALL

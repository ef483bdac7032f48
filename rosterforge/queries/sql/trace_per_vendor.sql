-- uses: normalized
SELECT source_vendor, first_name_raw, first_name_norm, dob_raw, dob_norm, relationship_raw, relationship_norm
FROM normalized
QUALIFY row_number() OVER (PARTITION BY source_vendor ORDER BY lineage_no) = 1

-- uses: dob_matrix
SELECT * FROM dob_matrix
QUALIFY dob_norm IS NULL
    OR row_number() OVER (
        PARTITION BY source_vendor, dob_norm IS NULL ORDER BY record_count DESC, dob_raw
    ) <= 3

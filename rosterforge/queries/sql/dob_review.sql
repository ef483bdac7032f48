-- uses: dob_review_sample
SELECT *, count(*) FILTER (dob_norm IS NULL) OVER (PARTITION BY source_vendor) AS unparsed_values
FROM dob_review_sample

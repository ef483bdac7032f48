-- uses: dob_matrix
SELECT source_vendor, count(*) AS unparsed_values FROM dob_matrix WHERE dob_norm IS NULL GROUP BY ALL

-- uses: normalized dob_readings
WITH by_text AS (
    SELECT dob_raw, min(reading) AS from_text
    FROM dob_readings
    GROUP BY ALL
    HAVING count(DISTINCT reading) = 1
), by_person AS (
    SELECT source_vendor, person_id_raw, min(dob_norm) AS from_person
    FROM normalized
    WHERE stripped_person_id_raw <> ''
    GROUP BY ALL
    HAVING count(DISTINCT dob_norm) = 1
)
SELECT load_run_id, source_vendor, source_file, source_row, dob_raw,
    coalesce(from_text, from_person) AS proposed_dob,
    CASE
        WHEN from_text IS NOT NULL THEN 'other_format'
        WHEN from_person IS NOT NULL THEN 'same_person_id'
        ELSE 'none'
    END AS basis
FROM normalized
LEFT JOIN by_text USING (dob_raw)
LEFT JOIN by_person USING (source_vendor, person_id_raw)
WHERE dob_norm IS NULL

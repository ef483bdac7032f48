-- uses: normalized dob_readings
WITH tallies AS (
    SELECT load_run_id, source_vendor, source_file, count(*) AS records, s.dob_format AS configured_format,
        count(dob_norm) AS configured_parsed, d.dob_format AS best_format, count(reading) AS best_parsed
    FROM normalized AS n
    LEFT JOIN feed_specs AS s USING (source_vendor)
    JOIN dob_readings AS d ON d.dob_raw IS NOT DISTINCT FROM n.dob_raw
    GROUP BY ALL
)
SELECT * FROM tallies
WHERE best_parsed > configured_parsed
QUALIFY row_number() OVER (
    PARTITION BY load_run_id, source_vendor, source_file ORDER BY best_parsed DESC, best_format
) = 1

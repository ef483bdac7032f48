-- uses: judged
SELECT load_run_id, source_vendor, source_file, source_row, outcome,
    row_number() OVER (
        stratum ORDER BY sha256(concat_ws('|', load_run_id, source_vendor, source_file, source_row))
    )::int AS draw_no,
    count(*) OVER stratum AS stratum_records,
    stratum_records / least(stratum_records, 25) AS weight
FROM judged
WINDOW stratum AS (PARTITION BY load_run_id, source_vendor, outcome)
QUALIFY draw_no <= 25

-- uses: records
SELECT load_run_id, source_vendor, source_file, source_row,
    row_number() OVER repeats AS occurrence,
    count(*) OVER (PARTITION BY load_run_id, content) AS occurrences,
    occurrence > 1 AS is_duplicate,
    first(source_vendor) OVER repeats AS kept_vendor,
    first(source_file) OVER repeats AS kept_file,
    first(source_row) OVER repeats AS kept_row
FROM records
WINDOW repeats AS (PARTITION BY load_run_id, content ORDER BY lineage_no)

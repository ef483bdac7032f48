WITH starts AS (
    SELECT source_file, unnest(range(1, length(source_file) + 1)) AS start FROM landed_files
), tokens AS (
    SELECT source_file, start,
        regexp_extract((' ' || source_file || ' ')[start:], '^\D(\d{4}-\d\d-\d\d|\d{8})\D', 1) AS token
    FROM starts
), days AS (
    SELECT source_file, arg_max(try_strptime(replace(token, '-', ''), '%Y%m%d')::date, start)
        AS source_extract_date
    FROM tokens
    WHERE token NOT LIKE '0000%'
    GROUP BY ALL
)
SELECT source_file, source_vendor, source_extract_date,
    (make_timestamp(epoch_us(modified_at))::date - source_extract_date)::int AS lag_days
FROM landed_files
LEFT JOIN days USING (source_file)

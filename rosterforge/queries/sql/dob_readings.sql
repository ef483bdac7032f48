-- uses: records
-- Every raw birth date, read in every configured format.
WITH patterns AS (
    SELECT DISTINCT dob_format, part,
        replace(regexp_escape(replace(dob_format, '%', '_')), '_' || part, '(_' || part || ')')
            .replace('_Y', '[0-9]{4}')
            .replace('_b', '[A-Za-z]{3}')
            .regexp_replace('_[md]', if(dob_format = '%Y%m%d', '[0-9]{2}', '[0-9]{1,2}'), 'g') AS pattern
    FROM feed_specs, unnest(['Y', 'm', 'b', 'd']) AS parts(part)
    WHERE dob_format IS NOT NULL
), pieces AS (
    SELECT dob_raw, dob_format, part, regexp_extract(stripped_dob_raw, '^' || pattern || '$', 1) AS piece
    FROM (SELECT DISTINCT dob_raw, stripped_dob_raw FROM records), patterns
), numbers AS (
    SELECT dob_raw, dob_format,
        max(nullif(try_cast(piece AS int), 0)) FILTER (part = 'Y') AS y,
        max(coalesce(try_cast(piece AS int), month(try_strptime(piece, '%b')))) FILTER (part IN ('m', 'b'))
            AS m,
        max(try_cast(piece AS int)) FILTER (part = 'd') AS d
    FROM pieces
    GROUP BY ALL
)
SELECT dob_raw, dob_format, try_cast(printf('%04d-%02d-%02d', y, m, d) AS date) AS reading
FROM numbers

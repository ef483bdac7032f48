SELECT source_vendor,
    count(*) AS total,
    count(*) FILTER (coalesce(first_name_raw, '') = '') AS missing_names,
    count(*) FILTER (coalesce(dob_raw, '') = '') AS missing_dob,
    count(*) FILTER (coalesce(address_line1, '') = '') AS missing_address
FROM raw_staging
GROUP BY ALL

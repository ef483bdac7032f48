-- uses: missing_field_profile normalization_scorecard trace_per_vendor verify_extraction
SELECT source_vendor, m.total AS raw_total, missing_names, missing_dob, missing_address,
    s.total AS silver_total, date_success_pct, unknown_rels, failed_names,
    (SELECT count(*) FROM verify_extraction AS v WHERE v.source_vendor = m.source_vendor AND NOT is_match)
        AS extraction_failures,
    t.* EXCLUDE (source_vendor)
FROM missing_field_profile AS m
JOIN normalization_scorecard AS s USING (source_vendor)
JOIN trace_per_vendor AS t USING (source_vendor)

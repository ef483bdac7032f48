-- uses: records dob_readings folded_texts
-- Each record with its normalized values, its member and its family.
SELECT
    r.*,
    f.folded AS first_name_norm,
    l.folded AS last_name_norm,
    d.reading AS dob_norm,
    coalesce(c.relationship, 'OTHER') AS relationship_norm,
    CASE
        WHEN lower(stripped_is_active_raw) IN ('y', '1', 'true', 'elig', 'active') THEN true
        WHEN lower(stripped_is_active_raw) IN ('n', '0', 'false', 'inelig', 'inactive', 'term') THEN false
    END AS is_active,
    stripped_first_name_raw <> '' AND stripped_last_name_raw <> '' AND dob_norm IS NOT NULL AS has_member,
    if(has_member, coalesce(nullif(f.folded, ''), lower(stripped_first_name_raw)), NULL) AS identity_first,
    if(has_member, coalesce(nullif(l.folded, ''), lower(stripped_last_name_raw)), NULL) AS identity_last,
    sha256(identity_first || '|' || identity_last || '|' || dob_norm) AS member_id_canonical,
    if(stripped_subscriber_id_raw <> '', r.source_vendor || ':' || subscriber_id_raw, NULL) AS family_id
FROM records AS r
LEFT JOIN folded_texts AS f ON f.text = r.first_name_raw
LEFT JOIN folded_texts AS l ON l.text = r.last_name_raw
LEFT JOIN feed_specs AS s ON s.source_vendor = r.source_vendor
LEFT JOIN dob_readings AS d ON d.dob_raw = r.dob_raw AND d.dob_format = s.dob_format
LEFT JOIN relationship_codes AS c
    ON c.source_vendor = r.source_vendor AND c.code = lower(r.stripped_relationship_raw)

-- uses: judged
WITH RECURSIVE placeholders AS (
    SELECT member_id_canonical FROM normalized WHERE has_member
    GROUP BY ALL
    HAVING count(DISTINCT [source_vendor, person_id_raw]) FILTER (stripped_person_id_raw <> '')
        + count(DISTINCT ssn_hash_raw) FILTER (stripped_ssn_hash_raw <> '') > 20
), people AS (
    FROM normalized ANTI JOIN placeholders USING (member_id_canonical)
), standing AS (
    SELECT least(l.member_id_canonical, r.member_id_canonical) AS a,
        greatest(l.member_id_canonical, r.member_id_canonical) AS b, same_person
    FROM match_reviews AS m
    JOIN people AS l ON (l.load_run_id, l.source_vendor, l.source_file, l.source_row)
        = (m.load_run_id, left_vendor, left_file, left_row)
    JOIN people AS r ON (r.load_run_id, r.source_vendor, r.source_file, r.source_row)
        = (m.load_run_id, right_vendor, right_file, right_row)
    WHERE same_person IS NOT NULL AND l.member_id_canonical <> r.member_id_canonical
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY queued_at DESC, review_id DESC) = 1
), links AS (
    SELECT unnest([a, b]) AS reached, unnest([b, a]) AS next FROM standing WHERE same_person
), chains AS (
    SELECT reached AS member_id_canonical, reached FROM links
    UNION
    SELECT member_id_canonical, next FROM chains JOIN links USING (reached)
), merges AS (
    SELECT member_id_canonical, min(reached) AS merged_id FROM chains GROUP BY ALL
)
SELECT load_run_id, source_vendor, source_file, source_row, member_id_canonical, merged_id,
    outcome AS old_outcome,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER (PARTITION BY load_run_id, merged_id, plan_type, fault ORDER BY lineage_no) > 1
            THEN 'PLAN_CONFLICT'
        WHEN bool_or(fault IS NULL AND plan_type = 'medical') OVER (PARTITION BY load_run_id, merged_id)
            THEN 'ACCEPTED'
        ELSE 'NO_MEDICAL'
    END AS new_outcome
FROM judged JOIN merges USING (member_id_canonical)

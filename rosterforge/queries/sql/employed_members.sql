-- uses: accepted unify_members
SELECT u.*, e.employer
FROM unify_members AS u
LEFT JOIN (
    SELECT load_run_id, member_id_canonical, arg_min(upper(stripped_group_id_raw), lineage_no) AS employer
    FROM accepted
    WHERE stripped_group_id_raw <> ''
    GROUP BY ALL
) AS e USING (load_run_id, member_id_canonical)

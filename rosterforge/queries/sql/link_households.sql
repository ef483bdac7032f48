-- uses: normalized
WITH RECURSIVE usable AS (
    FROM (
        SELECT DISTINCT load_run_id, member_id_canonical AS member, family_id
        FROM normalized WHERE has_member AND family_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY load_run_id, member) <= 20
        AND count(*) OVER (PARTITION BY load_run_id, family_id) <= 20
), links AS (
    SELECT DISTINCT load_run_id, a.member AS reached, b.member AS next
    FROM usable AS a JOIN usable AS b USING (load_run_id, family_id)
), chains AS (
    SELECT load_run_id, member_id_canonical, member_id_canonical AS reached FROM normalized WHERE has_member
    UNION
    SELECT load_run_id, member_id_canonical, next FROM chains JOIN links USING (load_run_id, reached)
)
SELECT load_run_id, member_id_canonical, min(reached) AS household_id, count(*) AS household_members
FROM chains
GROUP BY ALL

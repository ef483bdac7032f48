-- uses: normalized
WITH RECURSIVE identifiers AS (
    SELECT member_id_canonical AS member, [source_vendor, person_id_raw] AS identifier
    FROM normalized WHERE has_member AND stripped_person_id_raw <> ''
    UNION
    SELECT member_id_canonical, [ssn_hash_raw]
    FROM normalized
    WHERE has_member AND stripped_ssn_hash_raw <> ''
), usable AS (
    FROM identifiers
    QUALIFY count(*) OVER (PARTITION BY member) <= 20 AND count(*) OVER (PARTITION BY identifier) <= 20
), links AS (
    SELECT DISTINCT a.member AS reached, b.member AS next FROM usable AS a JOIN usable AS b USING (identifier)
), chains AS (
    SELECT member_id_canonical, member_id_canonical AS reached FROM normalized WHERE has_member
    UNION
    SELECT member_id_canonical, next FROM chains JOIN links USING (reached)
)
SELECT member_id_canonical, min(reached) AS person_id, count(*) AS person_members FROM chains GROUP BY ALL

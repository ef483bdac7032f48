-- uses: normalized
WITH unknown AS (
    SELECT DISTINCT source_vendor, lower(stripped_relationship_raw) AS code, member_id_canonical
    FROM normalized
    WHERE relationship_norm = 'OTHER' AND stripped_relationship_raw <> '' AND member_id_canonical IS NOT NULL
), votes AS (
    SELECT u.source_vendor, code, relationship_norm, count(DISTINCT member_id_canonical) AS voters
    FROM unknown AS u
    JOIN normalized USING (member_id_canonical)
    WHERE relationship_norm IN ('employee', 'spouse', 'dependent')
    GROUP BY ALL
), leaders AS (
    SELECT source_vendor, code, if(count(*) = 1, min(relationship_norm), NULL) AS relationship,
        max(voters) AS voters
    FROM (FROM votes QUALIFY voters = max(voters) OVER (PARTITION BY source_vendor, code))
    GROUP BY ALL
)
SELECT source_vendor, code, count(*) AS members, relationship, coalesce(voters, 0) AS agreeing_members
FROM unknown
LEFT JOIN leaders USING (source_vendor, code)
GROUP BY ALL

-- uses: normalized
SELECT source_vendor, person_id_raw, member_id_canonical,
    count(*) AS records,
    min(load_run_id) AS first_run_id,
    max(load_run_id) AS last_run_id,
    count(*) OVER (PARTITION BY source_vendor, person_id_raw) AS members_for_id,
    count(*) OVER (PARTITION BY source_vendor, member_id_canonical) AS ids_for_member
FROM normalized
WHERE has_member AND stripped_person_id_raw <> ''
GROUP BY source_vendor, person_id_raw, member_id_canonical

-- uses: normalized link_members
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY member_id_canonical) AS member_records
    FROM normalized
    JOIN link_members USING (member_id_canonical)
), identities AS (
    SELECT person_id, member_id_canonical AS best_member_id, identity_first, identity_last, dob_norm
    FROM owned
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY member_records DESC, member_id_canonical) = 1
), addresses AS (
    SELECT person_id, address_line1, city, state, zip
    FROM owned
    WHERE stripped_address_line1 <> ''
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY load_run_id DESC, lineage_no) = 1
), totals AS (
    SELECT person_id, count(*) AS records, count(DISTINCT source_vendor) AS vendor_count
    FROM owned
    GROUP BY ALL
)
SELECT * FROM identities LEFT JOIN addresses USING (person_id) JOIN totals USING (person_id)

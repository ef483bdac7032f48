-- uses: accepted folded_texts
WITH cells AS (
    SELECT load_run_id, member_id_canonical, plan_type, source_vendor, column_name, text,
        nullif(if(column_name = 'zip', folded[:5], folded), '') AS compared
    FROM accepted UNPIVOT (text FOR column_name IN (relationship_norm, address_line1, city, state, zip))
    JOIN folded_texts USING (text)
)
SELECT load_run_id, member_id_canonical, o.plan_type, column_name,
    m.source_vendor AS medical_vendor, m.text AS medical_value,
    o.source_vendor AS other_vendor, o.text AS other_value
FROM cells AS m
JOIN cells AS o USING (load_run_id, member_id_canonical, column_name)
WHERE m.plan_type = 'medical' AND o.plan_type <> 'medical' AND m.compared <> o.compared

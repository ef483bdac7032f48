-- uses: normalized
SELECT load_run_id, source_vendor, source_file, source_row, identity_first, identity_last, dob_norm,
    member_id_canonical, family_id
FROM normalized

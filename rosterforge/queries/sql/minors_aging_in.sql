-- uses: judged
SELECT load_run_id, member_id_canonical, dob_norm AS dob,
    (dob_norm + INTERVAL 18 YEAR)::date + (strftime(dob_norm, '%m-%d') = '02-29')::int AS eligible_from,
    (eligible_from - DATE '2025-01-01')::int AS days_to_wait,
    count(*) AS records,
    bool_or(plan_type = 'medical') AS has_medical
FROM judged
WHERE outcome = 'UNDER_18' AND dob_norm <= DATE '2025-01-01'
GROUP BY load_run_id, member_id_canonical, dob_norm

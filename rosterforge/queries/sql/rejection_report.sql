-- uses: judged
SELECT load_run_id, source_vendor, outcome,
    count(*) AS record_count,
    count(DISTINCT member_id_canonical) AS member_count,
    count(*) / sum(count(*)) OVER (PARTITION BY load_run_id, source_vendor) AS share
FROM judged
GROUP BY load_run_id, source_vendor, outcome

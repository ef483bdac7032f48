-- uses: apply_eligibility_rules
SELECT * FROM apply_eligibility_rules WHERE outcome IN ('ACCEPTED', 'NO_MEDICAL')

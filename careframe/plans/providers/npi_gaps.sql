-- Eligibility rows that the reference list, the CRM or both lack, case by case.
SELECT npi, provider_name, 'N' AS in_reference, 'N' AS in_crm, 'Missing from BOTH' AS status
FROM eligibility_npis ANTI JOIN reference_providers USING (npi) ANTI JOIN crm_providers USING (npi)
UNION ALL
SELECT npi, e.provider_name, 'N', 'Y', 'Missing from Reference'
FROM eligibility_npis e ANTI JOIN reference_providers USING (npi) JOIN crm_providers USING (npi)
UNION ALL
SELECT npi, e.provider_name, 'Y', 'N', 'Missing from CRM'
FROM eligibility_npis e ANTI JOIN crm_providers USING (npi) JOIN reference_providers USING (npi)

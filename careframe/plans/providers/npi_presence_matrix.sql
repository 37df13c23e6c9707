-- Which systems hold each NPI, once per combination of its rows.
SELECT
    npi,
    if(eligible, '✓', '✗') AS in_eligibility,
    if(listed, '✓', '✗') AS in_reference,
    if(recorded, '✓', '✗') AS in_crm,
    if(billable, '✓', '✗') AS in_claims,
    len(list_filter([eligible, listed, recorded, billable], lambda held: held))::INT AS system_count
FROM (SELECT npi, npi IS NOT NULL AS eligible FROM eligibility_npis)
FULL JOIN (SELECT npi, npi IS NOT NULL AS listed FROM reference_providers) USING (npi)
FULL JOIN (SELECT npi, npi IS NOT NULL AS recorded FROM crm_providers) USING (npi)
FULL JOIN (SELECT npi, npi IS NOT NULL AS billable FROM claims_providers) USING (npi)

-- Active reference rows without an eligibility row, with the days since their last claim.
SELECT
    npi, provider_name, added_date, last_claim_date,
    (DATE '2024-07-01' - last_claim_date)::INT AS days_since_claim
FROM (FROM reference_providers WHERE status = 'ACTIVE')
ANTI JOIN eligibility_npis USING (npi)

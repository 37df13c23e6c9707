-- The reference list after onboarding and deactivation.
WITH reviewed AS (
    SELECT
        *,
        status = 'ACTIVE' AND NOT EXISTS (FROM eligibility_npis e WHERE e.npi = r.npi) AS has_left
    FROM reference_providers r
)
SELECT
    npi,
    provider_name,
    if(has_left, 'INACTIVE', status) AS status,
    added_date,
    if(has_left, 'deactivate', 'keep') AS action
FROM reviewed
UNION ALL
SELECT npi, min(provider_name), 'PENDING', DATE '2024-07-01', 'insert'
FROM eligibility_npis
ANTI JOIN reference_providers USING (npi)
WHERE regexp_full_match(npi, '[0-9]{10}')
GROUP BY npi

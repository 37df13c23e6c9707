-- The worklist: each NPI with each of its issues.
WITH issues (npi, issue) AS (
    SELECT npi, 'missing_reference' FROM eligibility_npis ANTI JOIN reference_providers USING (npi)
    UNION
    SELECT npi, 'missing_crm' FROM eligibility_npis ANTI JOIN crm_providers USING (npi)
    UNION
    SELECT npi, 'missing_claims' FROM eligibility_npis ANTI JOIN claims_providers USING (npi)
    UNION
    SELECT npi, 'orphaned' FROM reference_providers ANTI JOIN eligibility_npis USING (npi)
    WHERE status = 'ACTIVE'
    UNION
    SELECT npi, 'name_mismatch' FROM reference_providers r JOIN crm_providers c USING (npi)
    WHERE r.provider_name <> c.provider_name
    UNION
    SELECT npi, 'specialty_mismatch' FROM reference_providers r JOIN crm_providers c USING (npi)
    WHERE r.specialty <> c.specialty
)
SELECT
    *,
    (SELECT max(member_count) FROM eligibility_npis e WHERE e.npi = issues.npi) AS member_count
FROM issues
WHERE npi IS NOT NULL

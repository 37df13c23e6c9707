-- The four headline figures of provider reconciliation.
UNPIVOT (
    SELECT
        (
            SELECT count(npi) FROM (
                SELECT npi FROM eligibility_npis
                UNION SELECT npi FROM reference_providers
                UNION SELECT npi FROM crm_providers
            )
        ) AS "Total Unique NPIs",
        (
            SELECT count(*) FROM eligibility_npis ANTI JOIN reference_providers USING (npi)
        ) AS "Missing from Reference",
        (
            SELECT count(*) FROM eligibility_npis ANTI JOIN crm_providers USING (npi)
        ) AS "Missing from CRM",
        (
            SELECT count(*)
            FROM eligibility_npis
            JOIN reference_providers USING (npi)
            JOIN crm_providers USING (npi)
        ) AS "Fully Reconciled"
)
ON COLUMNS(*) INTO NAME metric VALUE value

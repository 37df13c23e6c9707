-- Each field in which a CRM record differs from a reference row of its NPI.
WITH compared AS (
    SELECT
        npi,
        crm_id,
        unnest(['provider_name', 'specialty', 'city']) AS field,
        unnest([r.provider_name, r.specialty, r.city]) AS ref_value,
        unnest([c.provider_name, c.specialty, c.city]) AS crm_value
    FROM reference_providers r
    JOIN crm_providers c USING (npi)
)
SELECT DISTINCT
    *,
    CASE
        WHEN ref_value IS NULL THEN 'missing_in_reference'
        WHEN crm_value IS NULL THEN 'missing_in_crm'
        WHEN replace(lower(ref_value), ' ', '') = replace(lower(crm_value), ' ', '') THEN 'cosmetic'
        ELSE 'different'
    END AS kind
FROM compared
WHERE ref_value IS DISTINCT FROM crm_value

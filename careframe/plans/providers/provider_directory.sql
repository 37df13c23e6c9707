-- One entry per NPI, each field from the most trusted system that has it.
WITH held (trust, source, npi, name, specialty, dated) AS (
    SELECT 1, 'reference_providers', npi, provider_name, specialty, added_date
    FROM reference_providers
    UNION ALL
    SELECT 2, 'crm_providers', npi, provider_name, specialty, updated_at FROM crm_providers
    UNION ALL
    SELECT 3, 'eligibility_npis', npi, provider_name, NULL, first_seen_date FROM eligibility_npis
    UNION ALL
    SELECT 4, 'claims_providers', npi, provider_name, NULL, NULL FROM claims_providers
),
entries AS (
    SELECT trust, source, dated, nullif(trim(COLUMNS(['npi', 'name', 'specialty']), ' '), '')
    FROM held
)
SELECT
    npi,
    any_value(name ORDER BY trust, dated DESC NULLS LAST, name) AS provider_name,
    first(source ORDER BY trust) FILTER (name IS NOT NULL) AS name_source,
    any_value(specialty ORDER BY trust, dated DESC NULLS LAST, specialty) AS specialty,
    count(DISTINCT source)::INT AS system_count
FROM entries
WHERE regexp_full_match(npi, '[0-9]{10}')
GROUP BY npi

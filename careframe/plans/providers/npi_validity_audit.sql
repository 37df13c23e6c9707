-- The malformed NPIs of each table.
WITH held (source, npi) AS (
    SELECT 'eligibility_npis', npi FROM eligibility_npis
    UNION ALL SELECT 'reference_providers', npi FROM reference_providers
    UNION ALL SELECT 'crm_providers', npi FROM crm_providers
    UNION ALL SELECT 'claims_providers', npi FROM claims_providers
    UNION ALL SELECT 'payer_rosters', npi FROM payer_rosters
    UNION ALL SELECT 'claims', npi FROM claims
),
counted AS (
    SELECT source, npi, trim(npi, ' ') AS bare, count(*) AS row_count FROM held GROUP BY ALL
),
checked AS (
    SELECT
        *,
        [(ascii(('80840' || bare)[i]) - 48) * (2 - i % 2) FOR i IN range(1, 16)] AS products,
        regexp_full_match(bare, '[0-9]{10}')
            AND list_sum([product // 10 + product % 10 FOR product IN products]) % 10 = 0 AS sound
    FROM counted
)
SELECT
    source,
    npi,
    CASE
        WHEN ifnull(bare, '') = '' THEN 'missing'
        WHEN sound THEN 'padded'
        WHEN regexp_full_match(npi, '[0-9]{10}') THEN 'bad_check_digit'
        ELSE 'bad_format'
    END AS problem,
    row_count
FROM checked
WHERE (sound AND npi = bare) IS NOT TRUE

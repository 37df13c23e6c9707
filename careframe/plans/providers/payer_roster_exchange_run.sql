-- What each payer is to add, terminate or review on 2024-07-01, with what the provider billed it.
WITH listed AS (
    SELECT DISTINCT payer, npi
    FROM payer_rosters
    WHERE DATE '2024-07-01' BETWEEN effective_date AND coalesce(term_date, DATE '9999-12-31')
),
known AS (
    SELECT
        npi,
        count(*) FILTER (status = 'ACTIVE') > 0 AS is_active,
        min(nullif(provider_name, '')) AS provider_name
    FROM reference_providers
    GROUP BY npi
),
actions AS (
    SELECT payer, npi, 'add' AS action, provider_name
    FROM (SELECT *, unnest((SELECT list(DISTINCT payer) FROM payer_rosters)) AS payer FROM known)
    ANTI JOIN listed USING (payer, npi)
    WHERE is_active
    UNION ALL
    SELECT payer, npi, if(is_active IS NULL, 'review', 'terminate'), provider_name
    FROM listed
    LEFT JOIN known USING (npi)
    WHERE is_active IS NOT TRUE
)
SELECT
    payer, npi, action, provider_name,
    count(claim_id) AS claim_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed_amount
FROM actions
LEFT JOIN (SELECT DISTINCT * FROM claims) USING (payer, npi)
WHERE npi IS NOT NULL
GROUP BY ALL

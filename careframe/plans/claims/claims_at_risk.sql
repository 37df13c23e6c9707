-- Claims and amounts by payer and by the systems that lack their provider.
WITH checked AS (
    SELECT
        *,
        EXISTS (FROM reference_providers p WHERE p.npi = c.npi) AS listed,
        EXISTS (FROM claims_providers p WHERE p.npi = c.npi) AS billable
    FROM (SELECT DISTINCT * FROM claims) c
)
SELECT
    payer,
    CASE
        WHEN npi IS NULL THEN 'no_npi'
        WHEN listed THEN if(billable, 'known', 'missing_claims_system')
        ELSE if(billable, 'missing_reference', 'missing_both')
    END AS gap,
    count(*) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    ((2000 * denied_count + claim_count) // (2 * claim_count)) / 10 AS denied_pct
FROM checked
GROUP BY gap, ROLLUP (payer)

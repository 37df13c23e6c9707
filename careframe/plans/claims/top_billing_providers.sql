-- The ten providers with the most claims at each payer.
SELECT
    payer,
    (row_number() OVER (PARTITION BY payer ORDER BY count(*) DESC, npi))::INTEGER AS provider_rank,
    npi,
    count(*) AS claim_count,
    count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed_amount
FROM (SELECT DISTINCT * FROM claims)
WHERE npi IS NOT NULL
GROUP BY payer, npi
QUALIFY provider_rank <= 10

-- The onboarding queue once the whole feed has arrived.
SELECT
    npi,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * FROM claims)
ANTI JOIN reference_providers USING (npi)
WHERE npi IS NOT NULL
GROUP BY npi

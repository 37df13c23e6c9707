-- The daily totals per payer once the whole feed has arrived.
SELECT
    payer,
    service_date,
    count(*) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (received_at::DATE - service_date > 30) AS late_count
FROM (SELECT DISTINCT * FROM claims)
WHERE service_date IS NOT NULL
GROUP BY ALL

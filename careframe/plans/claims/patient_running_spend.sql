-- Each claim with its patient's cumulative amount.
SELECT
    claim_id, patient_id, service_date, amount,
    (sum(amount) OVER ledger)::DECIMAL(28, 2) AS running_total,
    row_number() OVER ledger AS running_count,
    (service_date - lag(service_date) OVER ledger)::INT AS days_since_previous
FROM (SELECT DISTINCT * FROM claims)
WHERE patient_id IS NOT NULL AND service_date IS NOT NULL
WINDOW ledger AS (PARTITION BY patient_id ORDER BY service_date, claim_id)

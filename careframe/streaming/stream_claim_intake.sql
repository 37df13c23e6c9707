-- The outcome of every claim once the whole feed has arrived in order.
WITH screened AS (
    SELECT DISTINCT
        *,
        (received_at::DATE - service_date)::INTEGER AS lag_days,
        CASE
            WHEN patient_id IS NULL OR service_date IS NULL OR npi IS NULL
                OR procedure_code IS NULL OR payer IS NULL THEN 'incomplete'
            WHEN lag_days < 0 THEN 'premature'
            WHEN lag_days > 90 THEN 'late'
        END AS defect
    FROM claims
),
timely AS (
    SELECT
        claim_id,
        first(claim_id) OVER (
            PARTITION BY payer, patient_id, service_date, npi, procedure_code
            ORDER BY received_at, claim_id
        ) AS first_id
    FROM screened
    WHERE defect IS NULL
)
SELECT
    claim_id, payer, service_date, amount, lag_days,
    coalesce(defect, if(first_id = claim_id, 'accepted', 'rebilled')) AS outcome,
    nullif(first_id, claim_id) AS original_claim_id
FROM screened
LEFT JOIN timely USING (claim_id)

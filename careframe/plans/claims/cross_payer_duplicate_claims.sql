-- The services that were billed to more than one payer.
SELECT
    patient_id, service_date, npi, procedure_code,
    count(*) AS claim_count,
    count(DISTINCT payer)::INT AS payer_count,
    string_agg(DISTINCT payer, ',' ORDER BY payer) AS payers,
    count(*) FILTER (claim_status = 'PAID') AS paid_count,
    (sum(amount) FILTER (claim_status = 'PAID'))::DECIMAL(28, 2) AS paid_amount
FROM (SELECT DISTINCT * FROM claims)
WHERE COLUMNS(['patient_id', 'service_date', 'npi', 'procedure_code']) IS NOT NULL
GROUP BY ALL
HAVING payer_count > 1

-- The claims of authorized events whose payer is none of the authorizing ones.
SELECT
    claim_id, c.patient_id, service_date, c.payer, amount,
    string_agg(DISTINCT a.payer, ',' ORDER BY a.payer) AS authorizing_payers
FROM clinical_events e
JOIN claims c ON c.patient_id = e.patient_id AND c.service_date = e.admit_date
JOIN authorizations a
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= e.discharge_date
    AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date
GROUP BY claim_id, c.patient_id, service_date, c.payer, amount
HAVING bool_and(a.payer <> c.payer)

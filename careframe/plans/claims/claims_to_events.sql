-- Each claim with the one event during which its service was given.
SELECT
    claim_id, c.patient_id, service_date, amount,
    first(event_id ORDER BY admit_date DESC, event_id) AS event_id,
    count(event_id) AS candidate_count,
    min(service_date - admit_date + 1)::INT AS day_of_stay
FROM (SELECT DISTINCT * FROM claims) c
LEFT JOIN clinical_events e
    ON c.patient_id = e.patient_id AND service_date BETWEEN admit_date AND discharge_date
GROUP BY claim_id, c.patient_id, service_date, amount

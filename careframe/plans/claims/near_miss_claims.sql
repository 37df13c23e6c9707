-- The nearest claims of the events whose nearest claim is one to three days off.
SELECT event_id, claim_id, (service_date - admit_date)::INT AS day_offset, amount
FROM clinical_events
JOIN (SELECT DISTINCT * FROM claims) USING (patient_id)
QUALIFY abs(day_offset) = min(abs(day_offset)) OVER (PARTITION BY event_id)
    AND abs(day_offset) BETWEEN 1 AND 3

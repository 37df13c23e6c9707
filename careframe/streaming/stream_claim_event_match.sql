-- Each claim with its events once the whole feed has arrived.
SELECT DISTINCT claim_id, event_id, office_name, received_at, amount
FROM claims c
LEFT JOIN clinical_events e ON c.patient_id = e.patient_id AND c.service_date = e.admit_date

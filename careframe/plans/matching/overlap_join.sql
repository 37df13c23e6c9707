-- Each event with every authorization row that overlaps it.
SELECT
    event_id, e.patient_id, admit_date, discharge_date,
    authorization_id, auth_start_date, auth_end_date
FROM clinical_events e
LEFT JOIN authorizations a
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= e.discharge_date
    AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date

-- Each admission with every inpatient authorization row that overlaps it.
SELECT event_id, e.patient_id, authorization_id, auth_type
FROM (FROM clinical_events WHERE event_type = 'ADMISSION') e
LEFT JOIN (FROM authorizations WHERE auth_type = 'INPATIENT') a
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= e.discharge_date
    AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date

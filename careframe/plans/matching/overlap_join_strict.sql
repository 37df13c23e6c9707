-- Each authorization row with every event under it; a missing end covers nothing.
SELECT authorization_id, a.patient_id, event_id
FROM authorizations a
LEFT JOIN clinical_events e
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= e.discharge_date
    AND a.auth_end_date >= e.admit_date

-- Distinct pairs of events and authorizations when a missing end is still open.
SELECT DISTINCT
    event_id,
    e.patient_id,
    authorization_id,
    if(authorization_id IS NULL, NULL, discharge_date IS NULL OR auth_end_date IS NULL)
        AS open_ended
FROM clinical_events e
LEFT JOIN authorizations a
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= ifnull(e.discharge_date, DATE 'infinity')
    AND ifnull(a.auth_end_date, DATE 'infinity') >= e.admit_date

-- Each event with the overlapping authorization that started nearest its admit date.
SELECT event_id, patient_id, admit_date, nearest.*, 1 AS match_rank
FROM clinical_events e
LEFT JOIN LATERAL (
    SELECT authorization_id, auth_start_date, abs(auth_start_date - e.admit_date)::INT AS days_apart
    FROM authorizations a
    WHERE a.patient_id = e.patient_id
        AND a.auth_start_date <= e.discharge_date
        AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date
    ORDER BY days_apart, authorization_id
    LIMIT 1
) nearest ON true

-- The days from each admission to its first HIE notice.
WITH notified AS (
    SELECT e.*, (
        SELECT min(notified_at)::DATE FROM hie_encounters h
        WHERE h.patient_id = e.patient_id
            AND h.encounter_start <= e.discharge_date
            AND h.encounter_end >= e.admit_date
    ) AS first_notified_date
    FROM clinical_events e
),
lags AS (SELECT *, (first_notified_date - admit_date)::INT AS lag_days FROM notified)
SELECT
    event_id, patient_id, admit_date, first_notified_date, lag_days,
    CASE
        WHEN lag_days IS NULL THEN 'not notified'
        WHEN lag_days >= 8 THEN '8+ days'
        WHEN lag_days >= 3 THEN '3-7 days'
        WHEN lag_days >= 1 THEN '1-2 days'
        WHEN lag_days = 0 THEN 'same day'
        ELSE 'early'
    END AS lag_bucket
FROM lags

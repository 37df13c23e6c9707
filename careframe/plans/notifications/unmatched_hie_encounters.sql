-- The HIE encounters without any matching event, with the reason.
WITH notices AS (
    SELECT
        *,
        patient_id IS NOT NULL AND encounter_start IS NOT NULL AND encounter_end IS NOT NULL
            AS whole,
        EXISTS (FROM clinical_events e WHERE h.patient_id = e.patient_id) AS known,
        EXISTS (
            FROM clinical_events e
            WHERE h.patient_id = e.patient_id
                AND h.encounter_start <= e.discharge_date
                AND h.encounter_end >= e.admit_date
        ) AS has_event
    FROM hie_encounters h
)
SELECT
    hie_encounter_id,
    CASE
        WHEN bool_or(whole AND known) THEN 'no_overlap'
        WHEN bool_or(whole) THEN 'unknown_patient'
        ELSE 'incomplete'
    END AS reason,
    count(*) AS notice_count,
    min(notified_at) AS first_notified_at
FROM notices
GROUP BY hie_encounter_id
HAVING NOT bool_or(has_event)

-- The pairs of a stay and a notice once both feeds have arrived.
SELECT DISTINCT
    admission_id, hie_encounter_id, notified_at, e.patient_id, recorded_at,
    notified_at < recorded_at AS notice_first
FROM admissions e
JOIN hie_encounters h
    ON h.patient_id = e.patient_id
    AND h.encounter_start <= e.discharge_date
    AND h.encounter_end >= e.admit_date
WHERE notified_at BETWEEN recorded_at - INTERVAL 168 HOURS AND recorded_at + INTERVAL 168 HOURS

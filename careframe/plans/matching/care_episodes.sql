-- Each event with the lowest event that it reaches through shared links.
WITH RECURSIVE links AS (
    SELECT event_id, 'authorization ' || authorization_id AS link
    FROM clinical_events e
    JOIN authorizations a
        ON a.patient_id = e.patient_id
        AND a.auth_start_date <= e.discharge_date
        AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date
    UNION
    SELECT event_id, 'encounter ' || hie_encounter_id
    FROM clinical_events e
    JOIN hie_encounters h
        ON h.patient_id = e.patient_id
        AND h.encounter_start <= e.discharge_date
        AND h.encounter_end >= e.admit_date
),
neighbours AS (
    SELECT DISTINCT x.event_id AS here, y.event_id AS there FROM links x JOIN links y USING (link)
),
reach (event_id, reached) AS (
    SELECT event_id, event_id FROM clinical_events
    UNION
    SELECT event_id, there FROM reach JOIN neighbours ON here = reached
)
SELECT event_id, min(reached) AS episode_id, count(*) AS episode_events
FROM reach
GROUP BY event_id

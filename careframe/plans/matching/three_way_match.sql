-- Each event with every combination of its claims, encounters and authorizations.
WITH flagged AS (
    SELECT
        e.*,
        EXISTS (
            FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
        ) AS has_claim,
        EXISTS (
            FROM hie_encounters h
            WHERE h.patient_id = e.patient_id
                AND h.encounter_start <= e.discharge_date
                AND h.encounter_end >= e.admit_date
        ) AS has_hie,
        EXISTS (
            FROM authorizations a
            WHERE a.patient_id = e.patient_id
                AND a.auth_start_date <= e.discharge_date
                AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date
        ) AS has_auth
    FROM clinical_events e
),
classified AS (
    SELECT *, CASE
        WHEN has_claim THEN if(has_auth, if(has_hie, 'full-match', 'claims-auth'), 'claims-only')
        WHEN has_hie THEN if(has_auth, 'hie-auth', 'hie-only')
        ELSE if(has_auth, 'auth-only', 'orphan')
    END AS match_type
    FROM flagged
)
SELECT event_id, e.patient_id, admit_date, claim_id, hie_encounter_id, authorization_id, match_type
FROM classified e
LEFT JOIN claims c ON c.patient_id = e.patient_id AND c.service_date = e.admit_date
LEFT JOIN hie_encounters h
    ON h.patient_id = e.patient_id
    AND h.encounter_start <= e.discharge_date
    AND h.encounter_end >= e.admit_date
LEFT JOIN authorizations a
    ON a.patient_id = e.patient_id
    AND a.auth_start_date <= e.discharge_date
    AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date

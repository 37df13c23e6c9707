-- Each event with its match class and the number of ids that match it per source.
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
SELECT
    event_id, patient_id, admit_date, region, office_name, cost, match_type,
    has_claim::INT AS has_claims,
    (
        SELECT min(claim_id) FROM claims c
        WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS claim_id,
    (
        SELECT count(DISTINCT claim_id) FROM claims c
        WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS claim_count,
    (
        SELECT count(DISTINCT hie_encounter_id) FROM hie_encounters h
        WHERE h.patient_id = e.patient_id
            AND h.encounter_start <= e.discharge_date
            AND h.encounter_end >= e.admit_date
    ) AS hie_count,
    (
        SELECT count(DISTINCT authorization_id) FROM authorizations a
        WHERE a.patient_id = e.patient_id
            AND a.auth_start_date <= e.discharge_date
            AND ifnull(a.auth_end_date, a.auth_start_date) >= e.admit_date
    ) AS auth_count
FROM classified e

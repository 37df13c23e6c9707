-- The events whose match class differs between the cut-off and now.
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
),
dated AS (
    SELECT
        e.*,
        (
            SELECT min(received_at) FROM claims c
            WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
        ) AS first_claim_at
    FROM classified e
)
SELECT
    event_id,
    CASE
        WHEN on_time THEN if(has_auth, if(has_hie, 'full-match', 'claims-auth'), 'claims-only')
        WHEN has_hie THEN if(has_auth, 'hie-auth', 'hie-only')
        ELSE if(has_auth, 'auth-only', 'orphan')
    END AS old_match_type,
    match_type AS new_match_type,
    first_claim_at
FROM (SELECT *, first_claim_at < TIMESTAMP '2024-04-01' AS on_time FROM dated)
WHERE old_match_type <> new_match_type

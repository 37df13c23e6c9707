-- Events and claim coverage by region, office and match type, with subtotals.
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
levels AS (
    SELECT
        region, office_name, match_type,
        count(*) AS event_count,
        count(*) FILTER (has_claim) AS claimed
    FROM classified
    GROUP BY ROLLUP (region, office_name, match_type)
)
SELECT
    ifnull(region, 'ALL REGIONS') AS region,
    ifnull(office_name, 'ALL OFFICES') AS office_name,
    ifnull(match_type, 'ALL TYPES') AS match_type,
    event_count,
    ((2000 * claimed + event_count) // nullif(2 * event_count, 0)) / 10 AS claims_pct
FROM levels

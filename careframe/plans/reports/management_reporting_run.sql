-- The office scorecard, straight from the extracts.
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
offices AS (
    SELECT
        region, office_name,
        count(*) AS event_count,
        count(*) FILTER (has_claim AND has_hie AND has_auth) AS full_match_count,
        count(*) FILTER (NOT (has_claim OR has_hie OR has_auth)) AS orphan_count,
        sum(cost)::DECIMAL(28, 2) AS total_cost,
        ((2000 * count(*) FILTER (has_claim) + count(*)) // (2 * count(*))) / 10 AS capture_rate,
        sum(count(*)) OVER (PARTITION BY region) AS in_region
    FROM flagged
    GROUP BY region, office_name
)
SELECT
    region, office_name, event_count, full_match_count, orphan_count, total_cost, capture_rate,
    ((2000 * event_count + in_region) // (2 * in_region)) / 10 AS pct_of_region,
    (rank() OVER (PARTITION BY region ORDER BY capture_rate DESC))::INT AS region_rank
FROM offices

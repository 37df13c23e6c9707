-- One profile per patient across the four matching sources.
WITH records AS (
    SELECT
        patient_id, 'event' AS system, event_id AS id, admit_date AS day, cost AS money,
        EXISTS (
            FROM claims WHERE claims.patient_id = event.patient_id AND service_date = admit_date
        ) AS is_claimed
    FROM clinical_events event
    UNION
    SELECT patient_id, 'claim', claim_id, service_date, amount, false FROM claims
    UNION
    SELECT patient_id, 'hie', hie_encounter_id, encounter_start, NULL, false FROM hie_encounters
    UNION
    SELECT patient_id, 'auth', authorization_id, auth_start_date, NULL, false FROM authorizations
)
SELECT
    patient_id,
    count(DISTINCT id) FILTER (system = 'event') AS event_count,
    count(DISTINCT id) FILTER (system = 'claim') AS claim_count,
    count(DISTINCT id) FILTER (system = 'hie') AS hie_count,
    count(DISTINCT id) FILTER (system = 'auth') AS auth_count,
    count(DISTINCT system)::INTEGER AS system_count,
    count(*) FILTER (is_claimed) AS claimed_events,
    (sum(money) FILTER (system = 'event'))::DECIMAL(28, 2) AS total_cost,
    (sum(money) FILTER (system = 'claim'))::DECIMAL(28, 2) AS billed_amount,
    min(day) AS first_date,
    max(day) AS last_date
FROM records
WHERE patient_id IS NOT NULL
GROUP BY patient_id

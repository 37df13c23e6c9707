-- The versions of each record, with the period in which each was valid.
WITH records AS (
    SELECT DISTINCT ON (patient_id, event_date, created_timestamp) *
    FROM source_events
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL AND created_timestamp IS NOT NULL
    ORDER BY patient_id, event_date, created_timestamp, record_id
),
openings AS (
    FROM records
    WINDOW submitted AS (PARTITION BY patient_id, event_date ORDER BY created_timestamp)
    QUALIFY row_number() OVER submitted = 1
        OR event_type IS DISTINCT FROM lag(event_type) OVER submitted
        OR cost IS DISTINCT FROM lag(cost) OVER submitted
)
SELECT
    patient_id, event_date,
    (row_number() OVER opened)::INT AS version,
    record_id, event_type, cost,
    created_timestamp AS valid_from,
    lead(created_timestamp) OVER opened AS valid_to
FROM openings
WINDOW opened AS (PARTITION BY patient_id, event_date ORDER BY created_timestamp)

-- The outcome of each delivered record.
SELECT
    record_id, patient_id, event_date,
    CASE
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN event_date IS NULL THEN 'no_date'
        WHEN created_timestamp IS NULL THEN 'no_timestamp'
        WHEN record_id = first_value(record_id) OVER newest_first THEN 'current'
        ELSE 'superseded'
    END AS outcome,
    count(*) AS deliveries
FROM source_events
GROUP BY record_id, patient_id, event_date, created_timestamp
WINDOW newest_first AS (
    PARTITION BY patient_id, event_date ORDER BY created_timestamp DESC NULLS LAST, record_id
)

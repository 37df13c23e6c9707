-- The current records once the whole feed has arrived.
SELECT DISTINCT ON (patient_id, event_date)
    patient_id, event_date, record_id, created_timestamp, event_type, cost,
    count(DISTINCT record_id) OVER (PARTITION BY patient_id, event_date) AS version_count
FROM source_events
WHERE patient_id IS NOT NULL AND event_date IS NOT NULL AND created_timestamp IS NOT NULL
ORDER BY patient_id, event_date, created_timestamp DESC, record_id

-- The current records after all three deliveries.
WITH delivered AS (
    SELECT
        *,
        1 + (received_at >= '2024-01-01')::INT + (received_at >= '2024-04-01')::INT AS batch
    FROM source_events
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL AND created_timestamp IS NOT NULL
)
SELECT DISTINCT ON (patient_id, event_date)
    patient_id, event_date, record_id, created_timestamp, event_type, cost,
    min(batch) OVER (PARTITION BY patient_id, event_date) AS inserted_batch,
    batch AS updated_batch
FROM delivered
ORDER BY patient_id, event_date, created_timestamp DESC, record_id

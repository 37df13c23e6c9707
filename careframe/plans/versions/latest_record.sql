-- The newest version of each record.
SELECT DISTINCT ON (patient_id, event_date) *, 1 AS row_rank
FROM source_events
ORDER BY patient_id, event_date, created_timestamp DESC NULLS LAST, record_id

-- The runs of two or more versions written at most 24 hours apart, once the feed has arrived.
WITH versions AS (
    SELECT DISTINCT record_id, patient_id, event_date, created_timestamp AS created
    FROM source_events
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL AND created_timestamp IS NOT NULL
),
marked AS (
    SELECT *, created > lag(created) OVER history + INTERVAL 24 HOURS AS follows_pause
    FROM versions
    WINDOW history AS (PARTITION BY patient_id, event_date ORDER BY created)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER history AS burst
    FROM marked
    WINDOW history AS (PARTITION BY patient_id, event_date ORDER BY created)
)
SELECT
    patient_id,
    event_date,
    min(created) AS burst_start,
    max(created) AS burst_end,
    count(*) AS record_count,
    first(record_id ORDER BY created DESC, record_id) AS final_record_id
FROM numbered
GROUP BY patient_id, event_date, burst
HAVING count(*) > 1

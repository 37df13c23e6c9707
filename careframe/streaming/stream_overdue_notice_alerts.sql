-- The stays without a notice within 48 hours, once both feeds have arrived.
WITH stays AS (
    SELECT
        admission_id,
        stay.patient_id,
        office_name,
        recorded_at + INTERVAL 48 HOURS AS due_at,
        min(notified_at) AS first_notified_at,
        stay.patient_id IS NULL OR admit_date IS NULL OR discharge_date IS NULL AS is_unmatchable
    FROM admissions stay
    LEFT JOIN hie_encounters notice
        ON notice.patient_id = stay.patient_id
        AND admit_date <= encounter_end
        AND encounter_start <= discharge_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE is_unmatchable,
    CASE
        WHEN is_unmatchable THEN 'unmatchable'
        WHEN first_notified_at IS NULL THEN 'open'
        ELSE 'closed'
    END AS status
FROM stays
WHERE (first_notified_at IS NULL OR first_notified_at > due_at)
    AND due_at < greatest(
        (SELECT max(recorded_at) FROM admissions), (SELECT max(notified_at) FROM hie_encounters)
    )

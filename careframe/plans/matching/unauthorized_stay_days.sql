-- The covered and uncovered days of each admission, checked day by day.
WITH stay_days AS (
    SELECT *, admit_date + unnest(range(discharge_date - admit_date + 1))::INT AS day
    FROM clinical_events
    WHERE event_type = 'ADMISSION' AND admit_date <= discharge_date
),
checked AS (
    SELECT *, EXISTS (
        FROM authorizations a
        WHERE a.patient_id = d.patient_id
            AND auth_type = 'INPATIENT'
            AND d.day BETWEEN auth_start_date AND ifnull(auth_end_date, auth_start_date)
    ) AS covered
    FROM stay_days d
)
SELECT
    event_id,
    count(*)::INT AS stay_days,
    (count(*) FILTER (covered))::INT AS covered_days,
    (count(*) FILTER (NOT covered))::INT AS uncovered_days,
    min(day) FILTER (NOT covered) AS first_uncovered_date
FROM checked
GROUP BY event_id

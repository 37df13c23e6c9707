-- The runs of consecutive days that each patient's authorizations cover.
WITH approvals AS (
    SELECT DISTINCT
        authorization_id,
        patient_id,
        auth_start_date AS first_day,
        ifnull(auth_end_date, auth_start_date) AS last_day
    FROM authorizations
    WHERE patient_id IS NOT NULL AND first_day <= last_day
),
starts AS (
    SELECT DISTINCT patient_id, first_day AS span_start
    FROM approvals a
    WHERE NOT EXISTS (
        FROM approvals b
        WHERE b.patient_id = a.patient_id AND a.first_day - 1 BETWEEN b.first_day AND b.last_day
    )
),
spans AS (
    SELECT a.patient_id, span_start, max(last_day) AS span_end, count(*) AS authorization_count
    FROM approvals a
    ASOF JOIN starts s ON a.patient_id = s.patient_id AND a.first_day >= s.span_start
    GROUP BY ALL
)
SELECT
    *,
    (span_start - lag(span_end) OVER (PARTITION BY patient_id ORDER BY span_start) - 1)::INT
        AS gap_days
FROM spans

-- Office names in four tiers by capture rate.
WITH claimed AS (
    SELECT e.*, EXISTS (
        FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS has_claim
    FROM clinical_events e
),
rates AS (
    SELECT
        office_name,
        (2000 * count(*) FILTER (has_claim) + count(*)) // (2 * count(*)) AS tenths
    FROM claimed
    GROUP BY ALL
)
SELECT
    office_name,
    tenths / 10 AS capture_rate,
    (ntile(4) OVER (ORDER BY tenths DESC, office_name NULLS FIRST))::INT AS quartile,
    ['Top 25%', 'Above Average', 'Below Average', 'Bottom 25%'][quartile] AS tier
FROM rates

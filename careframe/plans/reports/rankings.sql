-- Three rankings of office names, found by counting the offices above each.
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
    (SELECT 1 + count(*) FROM rates o WHERE o.tenths > r.tenths)::INT AS rank_with_gaps,
    (SELECT 1 + count(DISTINCT tenths) FROM rates o WHERE o.tenths > r.tenths)::INT AS rank_no_gaps,
    (count(*) OVER (ORDER BY tenths DESC, office_name NULLS FIRST))::INT AS unique_position
FROM rates r

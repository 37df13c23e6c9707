-- The daily, monthly and two office summaries, stacked.
WITH claimed AS (
    SELECT e.*, EXISTS (
        FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS has_claim
    FROM clinical_events e
),
entries AS (
    SELECT 'daily_summary' AS summary, admit_date AS event_date, cost, has_claim
    FROM claimed WHERE admit_date IS NOT NULL
    UNION ALL BY NAME
    SELECT
        'monthly_summary' AS summary, strftime(admit_date, '%Y-%m') AS month_year, cost, has_claim
    FROM claimed WHERE admit_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'office_summary' AS summary, office_name, cost, has_claim FROM claimed
    UNION ALL BY NAME
    SELECT 'office_metrics' AS summary, region, office_name, cost, has_claim FROM claimed
)
SELECT
    summary, event_date, month_year, region, office_name,
    count(*) AS event_count,
    sum(cost)::DECIMAL(28, 2) AS total_cost,
    ((2000 * count(*) FILTER (has_claim) + count(*)) // (2 * count(*))) / 10 AS capture_rate
FROM entries
GROUP BY ALL

-- The cost of each day, and of all days up to it.
WITH days AS (
    SELECT admit_date AS event_date, sum(cost)::DECIMAL(28, 2) AS daily_cost
    FROM clinical_events
    WHERE admit_date IS NOT NULL
    GROUP BY admit_date
)
SELECT
    today.event_date,
    today.daily_cost,
    sum(so_far.daily_cost)::DECIMAL(28, 2) AS running_total,
    count(*) AS running_count
FROM days today
JOIN days so_far ON so_far.event_date <= today.event_date
GROUP BY ALL

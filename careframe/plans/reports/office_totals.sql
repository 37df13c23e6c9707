-- Events and cost per office name and overall. The mean is rounded in whole cents.
WITH levels AS (
    SELECT
        office_name,
        count(*) AS event_count,
        sum(cost) AS total,
        nullif(count(cost), 0) AS costed
    FROM clinical_events
    GROUP BY ROLLUP (office_name)
)
SELECT
    ifnull(office_name, 'COMPANY TOTAL') AS office_name,
    event_count,
    total::DECIMAL(28, 2) AS total_cost,
    (sign(total) * (((200 * abs(total))::HUGEINT + costed) // (2 * costed)) * 0.01)::DECIMAL(18, 2)
        AS avg_cost
FROM levels

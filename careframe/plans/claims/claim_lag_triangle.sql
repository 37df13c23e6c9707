-- Claims by payer, service month and months until arrival, with running figures.
WITH cells AS (
    SELECT
        payer,
        strftime(service_date, '%Y-%m') AS service_month,
        date_diff('month', service_date, received_at::DATE)::INT AS lag_months,
        count(*) AS claim_count,
        ifnull(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM (SELECT DISTINCT * FROM claims)
    WHERE service_date IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT
        *,
        (sum(amount) OVER so_far)::DECIMAL(28, 2) AS cumulative_amount,
        sum(claim_count) OVER so_far AS arrived,
        sum(claim_count) OVER (PARTITION BY payer, service_month) AS in_all
    FROM cells
    WINDOW so_far AS (PARTITION BY payer, service_month ORDER BY lag_months)
)
SELECT * EXCLUDE (arrived, in_all), ((2000 * arrived + in_all) // (2 * in_all)) / 10 AS complete_pct
FROM running

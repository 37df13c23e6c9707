-- The chain-ladder estimate of what each payer and service month has yet to receive.
WITH arrived AS (
    SELECT
        payer,
        strftime(service_date, '%Y-%m') AS service_month,
        date_diff('month', service_date, DATE '2024-06-01') AS age,
        date_diff('month', service_date, received_at::DATE) AS lag,
        ifnull(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM claims)
    WHERE service_date < DATE '2024-07-01' AND received_at < TIMESTAMP '2024-07-01'
    GROUP BY ALL
),
steps AS (
    SELECT
        payer,
        step,
        (sum(amount) FILTER (lag <= step))::DOUBLE AS earlier,
        (sum(amount) FILTER (lag <= step + 1))::DOUBLE AS later
    FROM (SELECT *, unnest(range(age)) AS step FROM arrived)
    GROUP BY payer, step
    HAVING earlier > 0 AND later > 0
),
months AS (
    SELECT payer, service_month, age, sum(amount)::DECIMAL(28, 2) AS received_amount
    FROM arrived
    GROUP BY ALL
)
SELECT
    months.payer,
    service_month,
    received_amount,
    ifnull(product(later / earlier), 1) AS growth_factor,
    (received_amount * (growth_factor - 1))::DECIMAL(28, 2) AS outstanding_amount
FROM months
LEFT JOIN steps ON steps.payer = months.payer AND step >= age
GROUP BY months.payer, service_month, received_amount

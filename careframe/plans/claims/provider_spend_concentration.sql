-- All billing providers ranked, with their cumulative share.
WITH totals AS (
    SELECT npi, ifnull(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM claims)
    WHERE npi IS NOT NULL
    GROUP BY npi
)
SELECT
    *,
    rank() OVER dearest_first AS spend_rank,
    (sum(total_amount) OVER dearest_first)::DECIMAL(28, 2) AS cumulative_amount,
    100 * cumulative_amount::DOUBLE / nullif(sum(total_amount) OVER (), 0)::DOUBLE AS cumulative_pct
FROM totals
WINDOW dearest_first AS (ORDER BY total_amount DESC)

-- All patients ranked and tiered by billed amount.
WITH totals AS (
    SELECT patient_id, ifnull(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM claims)
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT
    *,
    rank() OVER dearest_first AS rank_with_gaps,
    dense_rank() OVER dearest_first AS rank_no_gaps,
    (ntile(4) OVER (ORDER BY total_amount DESC, patient_id))::INT AS quartile,
    ['Top 25%', 'Above Average', 'Below Average', 'Bottom 25%'][quartile] AS tier
FROM totals
WINDOW dearest_first AS (ORDER BY total_amount DESC)

-- Each uncovered stretch between two roster periods, with the claims for its days.
WITH periods AS (
    SELECT payer, npi, effective_date, ifnull(term_date, DATE 'infinity') AS last_day
    FROM payer_rosters
    WHERE effective_date <= last_day
),
lapses AS (
    SELECT payer, npi, ended.last_day + 1 AS lapse_start, min(later.effective_date) - 1 AS lapse_end
    FROM periods ended
    JOIN periods later USING (payer, npi)
    WHERE later.last_day > ended.last_day
    GROUP BY ALL
    HAVING lapse_start <= lapse_end
)
SELECT
    l.*,
    (lapse_end - lapse_start + 1)::INT AS lapse_days,
    count(claim_id) AS claim_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM lapses l
LEFT JOIN (SELECT DISTINCT * FROM claims) c
    ON c.payer = l.payer AND c.npi = l.npi AND service_date BETWEEN lapse_start AND lapse_end
GROUP BY ALL

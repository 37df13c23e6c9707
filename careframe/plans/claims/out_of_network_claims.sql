-- The claims that no roster row of their own payer covers.
WITH compared AS (
    SELECT
        claim_id, c.payer, npi, service_date, amount,
        r.payer AS roster_payer,
        service_date BETWEEN effective_date AND ifnull(term_date, DATE 'infinity') AS covers
    FROM claims c
    LEFT JOIN payer_rosters r USING (npi)
    WHERE npi IS NOT NULL AND service_date IS NOT NULL
)
SELECT
    claim_id, payer, npi, service_date, amount,
    if(bool_or(roster_payer = payer), 'outside_period', 'never_listed') AS reason,
    (count(DISTINCT roster_payer) FILTER (covers))::INT AS other_payer_count
FROM compared
GROUP BY claim_id, payer, npi, service_date, amount
HAVING count(*) FILTER (covers AND roster_payer = payer) = 0

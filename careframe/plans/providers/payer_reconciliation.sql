-- Which payers list each NPI.
SELECT
    npi,
    if(bool_or(payer = 'payer_a'), '✓', '✗') AS in_payer_a,
    if(bool_or(payer = 'payer_b'), '✓', '✗') AS in_payer_b,
    if(bool_or(payer = 'payer_c'), '✓', '✗') AS in_payer_c,
    if(bool_or(payer = 'payer_d'), '✓', '✗') AS in_payer_d,
    if(bool_or(payer = 'payer_e'), '✓', '✗') AS in_payer_e,
    (count(DISTINCT payer) FILTER (payer SIMILAR TO 'payer_[a-e]'))::INT AS system_count
FROM payer_rosters
WHERE npi IS NOT NULL
GROUP BY npi

-- Each claim with the id that its cleaned NPI leads to, found backwards from the ids in use.
WITH RECURSIVE providers AS (
    SELECT npi, min(replaced_by_npi) AS successor FROM reference_providers GROUP BY npi
),
resolved (npi, current_npi) AS (
    SELECT npi, npi FROM providers WHERE successor IS NULL
    UNION
    SELECT providers.npi, current_npi FROM resolved JOIN providers ON successor = resolved.npi
),
billed AS (
    SELECT DISTINCT
        claim_id, payer, amount, npi AS billed_npi,
        regexp_replace(translate(npi, '０１２３４５６７８９ -', '0123456789'), '\.0$', '') AS cleaned
    FROM claims
)
SELECT
    claim_id, payer, amount, billed_npi, current_npi,
    CASE
        WHEN ifnull(cleaned, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(cleaned, '[0-9]{10}') THEN 'malformed'
        WHEN providers.npi IS NULL THEN 'unknown'
        WHEN current_npi IS NULL THEN 'unresolved'
        WHEN successor IS NOT NULL THEN 'replaced'
        WHEN cleaned <> billed_npi THEN 'cleaned'
        ELSE 'ok'
    END AS outcome
FROM billed
LEFT JOIN providers ON providers.npi = cleaned AND regexp_full_match(providers.npi, '[0-9]{10}')
LEFT JOIN resolved ON resolved.npi = providers.npi

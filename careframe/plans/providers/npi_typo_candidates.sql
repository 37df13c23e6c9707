-- Reference NPIs among all the possible mistypings of each unknown NPI.
WITH strangers AS (
    SELECT npi FROM eligibility_npis UNION SELECT npi FROM claims
    EXCEPT SELECT npi FROM reference_providers
),
places AS (
    SELECT npi, unnest(range(1, 11))::INT AS i
    FROM strangers
    WHERE regexp_full_match(npi, '[0-9]{10}')
),
variants (unknown_npi, candidate_npi, error_kind, error_position) AS (
    SELECT npi, left(npi, i - 1) || unnest(range(10)) || substr(npi, i + 1), 'digit', i FROM places
    UNION
    SELECT npi, left(npi, i - 1) || reverse(substr(npi, i, 2)) || substr(npi, i + 2), 'swap', i
    FROM places
)
FROM variants
WHERE candidate_npi IN (SELECT npi FROM reference_providers)

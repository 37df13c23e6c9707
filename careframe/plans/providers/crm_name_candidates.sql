-- Unlinked CRM records with reference providers of nearly the same name, pair by pair.
-- levenshtein() counts bytes, so the code points of each pair are first given one byte each.
WITH unlinked AS (
    SELECT crm_id, replace(lower(provider_name), ' ', '') AS own
    FROM crm_providers ANTI JOIN reference_providers USING (npi)
),
listed AS (
    SELECT npi, replace(lower(provider_name), ' ', '') AS other
    FROM reference_providers
    WHERE npi IS NOT NULL
),
pairs AS (
    SELECT *, list_distinct(string_split(own || other, '')) AS alphabet
    FROM unlinked, listed
    WHERE own <> '' AND other <> ''
        AND abs(length(own) - length(other)) <= 2
        AND levenshtein(own, other) <= 2 * 4
)
SELECT
    crm_id,
    npi,
    min(levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(own, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(other, '')], '')
    ))::INT AS distance
FROM pairs
GROUP BY crm_id, npi
HAVING distance <= 2

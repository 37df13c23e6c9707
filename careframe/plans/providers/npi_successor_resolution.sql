-- The end of each chain of replacements, followed one step at a time.
WITH RECURSIVE providers AS (
    SELECT npi, min(replaced_by_npi) AS successor
    FROM reference_providers
    WHERE npi IS NOT NULL
    GROUP BY npi
),
walk (npi, reached, visited) AS (
    SELECT npi, npi, [npi] FROM providers
    UNION ALL
    SELECT walk.npi, successor, list_append(visited, successor)
    FROM walk
    JOIN providers ON providers.npi = reached
    WHERE NOT list_contains(visited, successor)
),
ends AS (
    SELECT
        walk.npi,
        reached AS current_npi,
        (len(visited) - 1)::INT AS hops,
        if(hops = 0, 'current', if(providers.npi IS NULL, 'unlisted', 'replaced')) AS resolution
    FROM walk
    LEFT JOIN providers ON providers.npi = reached
    WHERE successor IS NULL
)
SELECT npi, current_npi, hops, ifnull(resolution, 'loop') AS resolution
FROM providers
LEFT JOIN ends USING (npi)

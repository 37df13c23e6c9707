-- Each CRM record with all the records it reaches through NPIs and mailboxes.
WITH RECURSIVE records AS (
    SELECT
        crm_id,
        if(regexp_full_match(npi, ' *[0-9]{10} *'), trim(npi, ' '), NULL) AS npi,
        nullif(lower(trim(email, ' ')), '') AS email
    FROM crm_providers
),
neighbours (here, there) AS (
    SELECT x.crm_id, y.crm_id FROM records x JOIN records y USING (npi)
    UNION
    SELECT x.crm_id, y.crm_id FROM records x JOIN records y USING (email)
),
reach (crm_id, reached) AS (
    SELECT crm_id, crm_id FROM records
    UNION
    SELECT crm_id, there FROM reach JOIN neighbours ON here = reached
)
SELECT
    reach.crm_id,
    min(reached) AS cluster_id,
    count(*) AS cluster_size,
    count(DISTINCT npi) AS npi_count
FROM reach
JOIN records ON records.crm_id = reached
GROUP BY reach.crm_id

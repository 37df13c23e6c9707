-- The providers waiting at the end of each month, as of 2024-07-01.
WITH providers AS (
    SELECT npi, min(first_seen_date) AS seen, max(member_count) AS members
    FROM eligibility_npis
    WHERE npi IS NOT NULL
    GROUP BY npi
    HAVING seen <= DATE '2024-07-01'
),
listed AS (SELECT npi, min(added_date) AS added FROM reference_providers GROUP BY npi),
months AS (
    SELECT month::DATE AS month, least(last_day(month), DATE '2024-07-01') AS as_of_date
    FROM (
        SELECT unnest(
            generate_series(date_trunc('month', min(seen)), DATE '2024-07-01', INTERVAL 1 MONTH)
        ) AS month
        FROM providers
    )
),
states AS (
    SELECT *, listed.npi IS NULL OR added > as_of_date AS waits
    FROM months
    JOIN providers ON seen <= as_of_date
    LEFT JOIN listed USING (npi)
    LEFT JOIN (SELECT DISTINCT npi, true AS in_crm FROM crm_providers) USING (npi)
    LEFT JOIN (SELECT DISTINCT npi, true AS in_claims FROM claims_providers) USING (npi)
)
SELECT
    as_of_date,
    count(*) FILTER (seen >= month) AS newly_seen,
    count(*) FILTER (waits) AS waiting,
    ifnull(sum(members) FILTER (waits), 0)::BIGINT AS waiting_members,
    count(*) FILTER (waits AND in_crm IS NULL) AS missing_crm,
    count(*) FILTER (waits AND in_claims IS NULL) AS missing_claims,
    ((20 * sum(as_of_date - seen) FILTER (waits) + waiting) // nullif(2 * waiting, 0)) / 10
        AS avg_days_waiting
FROM states
GROUP BY as_of_date

-- The captioned lines for offices, regions and the company, each counted by itself.
WITH claimed AS (
    SELECT e.*, EXISTS (
        FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS has_claim
    FROM clinical_events e
),
lines (line_item, events, with_claims, sort_order) AS (
    SELECT office_name, count(*), count(*) FILTER (has_claim), 2
    FROM claimed GROUP BY region, office_name
    UNION ALL
    SELECT '>> ' || region || ' TOTAL', count(*), count(*) FILTER (has_claim), 1
    FROM claimed GROUP BY region
    UNION ALL
    SELECT '=== COMPANY TOTAL ===', count(*), count(*) FILTER (has_claim), 0 FROM claimed
)
SELECT
    line_item, events, with_claims,
    ((2000 * with_claims + events) // nullif(2 * events, 0)) / 10 AS claims_pct,
    sort_order
FROM lines

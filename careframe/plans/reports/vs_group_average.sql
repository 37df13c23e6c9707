-- Each office's capture rate against its region's mean, compared in whole tenths.
WITH claimed AS (
    SELECT e.*, EXISTS (
        FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS has_claim
    FROM clinical_events e
),
rates AS (
    SELECT
        region, office_name,
        (2000 * count(*) FILTER (has_claim) + count(*)) // (2 * count(*)) AS tenths
    FROM claimed
    GROUP BY ALL
),
regions AS (SELECT region, sum(tenths) AS total, count(*) AS offices FROM rates GROUP BY region)
SELECT
    rates.region,
    office_name,
    tenths / 10 AS capture_rate,
    total / offices / 10 AS region_avg,
    (tenths * offices - total) / offices / 10 AS vs_region_avg,
    if(tenths * offices < total, 'Below Average', 'Above Average') AS performance
FROM rates
JOIN regions ON rates.region IS NOT DISTINCT FROM regions.region

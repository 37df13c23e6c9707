-- Each office's monthly capture rate, with its change and its rank in the region.
WITH claimed AS (
    SELECT e.*, EXISTS (
        FROM claims c WHERE c.patient_id = e.patient_id AND c.service_date = e.admit_date
    ) AS has_claim
    FROM clinical_events e
),
rates AS (
    SELECT
        region, office_name, date_trunc('month', admit_date) AS month, count(*) AS event_count,
        (2000 * count(*) FILTER (has_claim) + count(*)) // (2 * count(*)) AS tenths
    FROM claimed
    GROUP BY ALL
)
SELECT
    this.region,
    this.office_name,
    strftime(this.month, '%Y-%m') AS month_year,
    this.event_count,
    this.tenths / 10 AS capture_rate,
    (this.tenths - earlier.tenths) / 10 AS rate_change,
    (rank() OVER (PARTITION BY this.region, this.month ORDER BY this.tenths DESC))::INT
        AS region_rank
FROM rates this
LEFT JOIN rates earlier
    ON earlier.region IS NOT DISTINCT FROM this.region
    AND earlier.office_name IS NOT DISTINCT FROM this.office_name
    AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.month IS NOT NULL

-- How many of each month's new patients have a stay in each later month.
WITH stays AS (
    SELECT patient_id, admit_date, min(admit_date) OVER (PARTITION BY patient_id) AS first_date
    FROM admissions
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
),
cells AS (
    SELECT
        strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, admit_date)::INT AS months_since,
        count(DISTINCT patient_id) AS active_patients
    FROM stays
    GROUP BY ALL
),
cohorts AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT patient_id) AS cohort_size
    FROM stays
    GROUP BY ALL
)
SELECT *, ((2000 * active_patients + cohort_size) // (2 * cohort_size)) / 10 AS active_pct
FROM cells
JOIN cohorts USING (cohort_month)

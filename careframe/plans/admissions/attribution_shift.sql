-- Patients by their attributed office in two consecutive years.
WITH yearly AS (
    SELECT DISTINCT ON (patient_id, year) patient_id, year(admit_date)::INT AS year, office_name
    FROM clinical_events
    WHERE patient_id IS NOT NULL AND office_name IS NOT NULL AND admit_date IS NOT NULL
    GROUP BY patient_id, year, office_name
    ORDER BY patient_id, year, count(*) DESC, max(admit_date) DESC, office_name
),
flows AS (
    SELECT
        this.year AS to_year,
        earlier.office_name AS from_office,
        this.office_name AS to_office,
        count(*) AS patient_count,
        sum(count(*)) OVER (PARTITION BY to_year, from_office) AS leaving
    FROM yearly this
    JOIN yearly earlier ON earlier.patient_id = this.patient_id AND earlier.year = this.year - 1
    GROUP BY to_year, from_office, to_office
)
SELECT * EXCLUDE (leaving), ((2000 * patient_count + leaving) // (2 * leaving)) / 10 AS share_pct
FROM flows

-- The share of discharges with an outpatient visit in the next 14 days, at three levels.
WITH checked AS (
    SELECT region, office_name, discharge_date + 14 < DATE '2024-07-01' AS due, EXISTS (
        FROM clinical_events e
        WHERE e.patient_id = a.patient_id
            AND e.event_type = 'OUTPATIENT'
            AND e.admit_date - a.discharge_date BETWEEN 1 AND 14
    ) AS seen
    FROM admissions a
    WHERE patient_id IS NOT NULL AND discharge_date IS NOT NULL
)
SELECT
    region,
    office_name,
    CASE grouping(region, office_name)
        WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'REGION SUBTOTAL' ELSE 'GRAND TOTAL'
    END AS row_level,
    count(*) FILTER (due) AS discharges,
    count(*) FILTER (due AND seen) AS followed_up,
    count(*) FILTER (NOT due) AS pending,
    ((2000 * followed_up + discharges) // nullif(2 * discharges, 0)) / 10 AS follow_up_pct
FROM checked
GROUP BY ROLLUP (region, office_name)

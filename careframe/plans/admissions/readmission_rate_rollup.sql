-- Readmission rates per office, per region and overall.
WITH stays AS (
    SELECT *, lead(admit_date) OVER history - discharge_date AS gap
    FROM admissions
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
)
SELECT
    region,
    office_name,
    CASE grouping(region, office_name)
        WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'REGION SUBTOTAL' ELSE 'GRAND TOTAL'
    END AS row_level,
    count(*) AS discharges,
    count(*) FILTER (gap <= 30) AS readmits,
    count(*) FILTER (gap <= 0) AS transfers,
    ((2000 * readmits + discharges) // nullif(2 * discharges, 0)) / 10 AS readmit_pct,
    ((2000 * (readmits - transfers) + discharges) // nullif(2 * discharges, 0)) / 10
        AS net_readmit_pct
FROM stays
WHERE discharge_date IS NOT NULL
GROUP BY ROLLUP (region, office_name)

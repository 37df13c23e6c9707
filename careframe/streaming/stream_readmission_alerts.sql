-- The alerts that stand once the whole feed has arrived.
SELECT
    admission_id,
    patient_id,
    lead(admission_id) OVER history AS next_admission_id,
    (lead(admit_date) OVER history - discharge_date)::INT AS days_to_readmit
FROM admissions
WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
QUALIFY days_to_readmit <= 30

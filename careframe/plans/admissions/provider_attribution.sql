-- The office at which each patient had most stays.
SELECT DISTINCT ON (patient_id)
    patient_id, office_name, count(*) AS visit_count, max(admit_date) AS last_visit_date
FROM admissions
WHERE patient_id IS NOT NULL AND office_name IS NOT NULL
GROUP BY patient_id, office_name
ORDER BY patient_id, visit_count DESC, last_visit_date DESC NULLS LAST, office_name

-- Each patient's most recent stay.
SELECT DISTINCT ON (patient_id) patient_id, admit_date, discharge_date, diagnosis, 1 AS visit_number
FROM admissions
ORDER BY patient_id, admit_date DESC NULLS LAST, admission_id

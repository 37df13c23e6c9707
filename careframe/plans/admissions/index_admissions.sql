-- Index stays and their readmissions, found by walking each patient's stays in turn.
WITH RECURSIVE stays AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id) AS place
    FROM admissions
    WHERE patient_id IS NOT NULL AND admit_date <= discharge_date
),
walk (
    admission_id, patient_id, index_admission_id, index_number, readmit_number, place, closes
) AS (
    SELECT admission_id, patient_id, admission_id, 1::BIGINT, 0::BIGINT, place, discharge_date + 30
    FROM stays
    WHERE place = 1
    UNION ALL
    SELECT
        s.admission_id,
        s.patient_id,
        if(admit_date <= closes, index_admission_id, s.admission_id),
        if(admit_date <= closes, index_number, index_number + 1),
        if(admit_date <= closes, readmit_number + 1, 0),
        s.place,
        if(admit_date <= closes, closes, discharge_date + 30)
    FROM walk
    JOIN stays s ON s.patient_id = walk.patient_id AND s.place = walk.place + 1
)
SELECT * EXCLUDE (place, closes) FROM walk

-- Each stay with the gap to the patient's next one.
WITH numbered AS (
    SELECT *, row_number() OVER history AS place
    FROM admissions
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date NULLS FIRST, admission_id)
)
SELECT
    this.admission_id, this.patient_id, this.admit_date, this.discharge_date,
    later.admit_date AS next_admit_date,
    (later.admit_date - this.discharge_date)::INT AS days_to_readmit,
    if(days_to_readmit <= 30, 'READMIT-30', 'OK') AS readmit_flag
FROM numbered this
LEFT JOIN numbered later
    ON later.patient_id IS NOT DISTINCT FROM this.patient_id AND later.place = this.place + 1

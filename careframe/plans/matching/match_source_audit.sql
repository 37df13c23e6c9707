-- Defect counts for each of the four matching sources.
WITH audited (source, id, patient_id, first_day, last_day) AS (
    SELECT 'clinical_events', event_id, patient_id, admit_date, discharge_date FROM clinical_events
    UNION ALL
    SELECT 'claims', claim_id, patient_id, service_date, service_date FROM claims
    UNION ALL
    SELECT 'hie_encounters', hie_encounter_id, patient_id, encounter_start, encounter_end
    FROM hie_encounters
    UNION ALL
    SELECT 'authorizations', authorization_id, patient_id, auth_start_date, auth_end_date
    FROM authorizations
),
weighed AS (
    SELECT
        *,
        count(patient_id) OVER (PARTITION BY source, patient_id) AS patient_rows,
        EXISTS (FROM clinical_events e WHERE e.patient_id = audited.patient_id) AS known
    FROM audited
)
SELECT
    source,
    count(id) AS row_count,
    count(id) - count(DISTINCT id) AS repeated_ids,
    count(id) - count(patient_id) AS null_patient,
    count(id) - count(first_day) AS null_start,
    count(id) - count(last_day) AS null_end,
    count(id) FILTER (last_day < first_day) AS reversed_ranges,
    count(patient_id) FILTER (NOT known) AS unknown_patient,
    ifnull(max(patient_rows), 0) AS top_patient_rows
FROM unnest(['clinical_events', 'claims', 'hie_encounters', 'authorizations']) AS sources (source)
LEFT JOIN weighed USING (source)
GROUP BY source

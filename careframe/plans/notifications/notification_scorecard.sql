-- Completeness and speed of HIE notices per office, per region and overall.
WITH notified AS (
    SELECT e.*, (
        SELECT min(notified_at)::DATE FROM hie_encounters h
        WHERE h.patient_id = e.patient_id
            AND h.encounter_start <= e.discharge_date
            AND h.encounter_end >= e.admit_date
    ) AS first_notified_date
    FROM clinical_events e
),
lags AS (SELECT *, (first_notified_date - admit_date)::INT AS lag_days FROM notified)
SELECT
    region,
    office_name,
    CASE grouping(region, office_name)
        WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'REGION SUBTOTAL' ELSE 'GRAND TOTAL'
    END AS row_level,
    count(*) AS event_count,
    count(lag_days) AS notified_count,
    ((2000 * count(*) FILTER (lag_days <= 2) + count(*)) // nullif(2 * count(*), 0)) / 10
        AS timely_pct,
    median(lag_days)::DOUBLE AS median_lag
FROM lags
GROUP BY ROLLUP (region, office_name)

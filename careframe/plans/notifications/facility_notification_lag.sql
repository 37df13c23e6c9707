-- Percentiles of the days until each facility's first notice of an encounter.
WITH first_notices AS (
    SELECT DISTINCT ON (facility, hie_encounter_id)
        facility, (notified_at::DATE - encounter_start)::INT AS lag
    FROM hie_encounters
    WHERE lag IS NOT NULL
    ORDER BY facility, hie_encounter_id, notified_at, lag
),
levels AS (
    SELECT
        facility,
        if(grouping(facility) = 0, 'DETAIL', 'GRAND TOTAL') AS row_level,
        count(*) AS encounters,
        list_sort(list(lag)) AS lags
    FROM first_notices
    GROUP BY ROLLUP (facility)
)
SELECT
    facility,
    row_level,
    encounters,
    lags[(50 * encounters + 99) // 100] AS p50_lag,
    lags[(90 * encounters + 99) // 100] AS p90_lag,
    lags[-1] AS max_lag
FROM levels

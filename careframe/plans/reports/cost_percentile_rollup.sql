-- Percentiles of cost, read from the sorted costs of each group.
WITH levels AS (
    SELECT
        region,
        office_name,
        CASE grouping(region, office_name)
            WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'REGION SUBTOTAL' ELSE 'GRAND TOTAL'
        END AS row_level,
        count(*) AS cost_count,
        list_sort(list(cost)) AS costs
    FROM clinical_events
    WHERE cost IS NOT NULL
    GROUP BY ROLLUP (region, office_name)
)
SELECT
    * EXCLUDE (costs),
    costs[(25 * cost_count + 99) // 100] AS p25,
    costs[(50 * cost_count + 99) // 100] AS p50,
    costs[(75 * cost_count + 99) // 100] AS p75,
    costs[(95 * cost_count + 99) // 100] AS p95
FROM levels

-- Event counts at three levels, each counted by itself.
SELECT region, office_name, count(*) AS event_count, 'DETAIL' AS row_level
FROM clinical_events GROUP BY ALL
UNION ALL
SELECT region, NULL, count(*), 'REGION SUBTOTAL' FROM clinical_events GROUP BY region
UNION ALL
SELECT NULL, NULL, count(*), 'GRAND TOTAL' FROM clinical_events

-- Labelled event counts at three levels, each counted by itself.
WITH levels AS (
    SELECT region, office_name, count(*) AS event_count FROM clinical_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT region, count(*) AS event_count FROM clinical_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT count(*) AS event_count FROM clinical_events
)
SELECT * REPLACE (ifnull(region, 'TOTAL') AS region, ifnull(office_name, 'SUBTOTAL') AS office_name)
FROM levels

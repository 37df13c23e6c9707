-- Each office name's share of all events.
SELECT
    *,
    ((2000 * event_count + company_total) // (2 * company_total)) / 10 AS pct_of_total
FROM
    (SELECT office_name, count(*) AS event_count FROM clinical_events GROUP BY office_name),
    (SELECT count(*) AS company_total FROM clinical_events)

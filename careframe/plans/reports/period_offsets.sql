-- Each month's event count beside those three rows before and after.
WITH months AS (
    SELECT
        strftime(admit_date, '%Y-%m') AS month_year,
        count(*) AS event_count,
        row_number() OVER (ORDER BY month_year) AS place
    FROM clinical_events
    WHERE admit_date IS NOT NULL
    GROUP BY month_year
)
SELECT
    this.month_year,
    this.event_count,
    earlier.event_count AS value_before,
    later.event_count AS value_after
FROM months this
LEFT JOIN months earlier ON earlier.place = this.place - 3
LEFT JOIN months later ON later.place = this.place + 3

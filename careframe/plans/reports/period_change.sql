-- Each month's event count against that of the month in the row before.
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
    earlier.event_count AS prev_month,
    this.event_count - prev_month AS month_change,
    sign(month_change) * ((2000 * abs(month_change) + prev_month) // (2 * prev_month)) / 10
        AS pct_change
FROM months this
LEFT JOIN months earlier ON earlier.place = this.place - 1

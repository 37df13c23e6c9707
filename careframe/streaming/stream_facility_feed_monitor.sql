-- Each facility's notices in the week up to every closed day, and in the week before.
WITH notices AS (
    SELECT DISTINCT hie_encounter_id, facility, notified_at, notified_at::DATE AS day
    FROM hie_encounters
    WHERE notified_at IS NOT NULL
),
volumes AS (
    SELECT
        facility,
        day + age::INTEGER AS report_date,
        count(*) FILTER (age < 7) AS notice_count,
        count(*) FILTER (age >= 7) AS previous_count
    FROM (SELECT *, unnest(range(14)) AS age FROM notices)
    GROUP BY ALL
)
SELECT
    *,
    sign(notice_count - previous_count)
        * ((2000 * abs(notice_count - previous_count) + previous_count)
            // nullif(2 * previous_count, 0))
        / 10 AS pct_change
FROM volumes
WHERE report_date < (SELECT max(day) FROM notices)

-- The stays in progress per region and day, counted day by day.
WITH stay_days AS (
    SELECT *, admit_date + unnest(range(discharge_date - admit_date + 1))::INT AS census_date
    FROM admissions
    WHERE admit_date <= discharge_date
)
SELECT
    region,
    census_date,
    count(*) AS in_house,
    count(*) FILTER (census_date = admit_date) AS admitted,
    count(*) FILTER (census_date = discharge_date) AS discharged
FROM stay_days
GROUP BY ALL

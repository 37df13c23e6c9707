-- The members whose providers differ between a payer's consecutive files.
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM eligibility_files
),
members AS (
    SELECT payer, file_date, fields[1] AS member_id, fields[2] AS npi, nullif(fields[3], '') AS name
    FROM split
    WHERE len(fields) = 4
        AND fields[1] <> ''
        AND regexp_full_match(fields[2], '[0-9]{10}')
        AND regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(fields[4] AS DATE) >= DATE '0001-01-01'
),
listings AS (
    SELECT payer, file_date, member_id, string_agg(DISTINCT npi, ',' ORDER BY npi) AS npis
    FROM members
    GROUP BY ALL
),
comparisons AS (
    SELECT payer, file_date, lag(file_date) OVER (PARTITION BY payer ORDER BY file_date) AS earlier
    FROM (SELECT DISTINCT payer, file_date FROM members)
    QUALIFY earlier IS NOT NULL
),
before AS (
    SELECT c.payer, c.file_date, member_id, npis AS old_npis
    FROM comparisons c JOIN listings l ON l.payer = c.payer AND l.file_date = c.earlier
),
after AS (
    SELECT payer, file_date, member_id, npis AS new_npis
    FROM comparisons JOIN listings USING (payer, file_date)
)
SELECT
    payer, file_date, member_id,
    if(old_npis IS NULL, 'added', if(new_npis IS NULL, 'dropped', 'provider_changed')) AS change,
    old_npis, new_npis
FROM before
FULL JOIN after USING (payer, file_date, member_id)
WHERE old_npis IS DISTINCT FROM new_npis

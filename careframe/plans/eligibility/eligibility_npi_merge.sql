-- The list of eligibility providers once the files are merged into it.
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
sent AS (
    SELECT
        npi,
        min(name) AS name,
        min(file_date) AS seen,
        count(DISTINCT member_id) FILTER (file_date = last_file) AS members
    FROM (SELECT *, max(file_date) OVER (PARTITION BY npi) AS last_file FROM members)
    GROUP BY npi
),
kept AS (
    SELECT
        npi,
        max(nullif(provider_name, '')) AS name,
        min(first_seen_date) AS seen,
        max(member_count) AS members
    FROM eligibility_npis
    WHERE npi IS NOT NULL
    GROUP BY npi
)
SELECT
    npi,
    ifnull(kept.name, sent.name) AS provider_name,
    least(kept.seen, sent.seen) AS first_seen_date,
    ifnull(sent.members, kept.members) AS member_count,
    if(kept.npi IS NULL, 'insert', if(sent.npi IS NULL, 'keep', 'update')) AS action
FROM kept
FULL JOIN sent USING (npi)

-- The outcome of each line, with the fields of the good ones.
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM eligibility_files
)
SELECT
    line_id, payer, file_date,
    CASE
        WHEN ifnull(trim(raw_line, ' '), '') = '' THEN 'blank'
        WHEN fields[1:2] = ['member_id', 'npi'] THEN 'header'
        WHEN len(fields) <> 4 THEN 'bad_field_count'
        WHEN fields[1] = '' THEN 'no_member'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{10}') THEN 'bad_npi'
        WHEN regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(fields[4] AS DATE) >= DATE '0001-01-01' THEN 'ok'
        ELSE 'bad_date'
    END AS outcome,
    if(outcome = 'ok', fields[1], NULL) AS member_id,
    if(outcome = 'ok', fields[2], NULL) AS npi,
    if(outcome = 'ok', nullif(fields[3], ''), NULL) AS provider_name,
    if(outcome = 'ok', try_cast(fields[4] AS DATE), NULL) AS effective_date
FROM split

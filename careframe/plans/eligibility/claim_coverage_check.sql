-- Each claim of a month with a member file, and the payers who covered its patient then.
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM eligibility_files
),
links AS (
    SELECT DISTINCT ON (payer, member_id) payer, member_id, patient_id
    FROM member_crosswalk
    ORDER BY payer, member_id, linked_at DESC, link_id DESC
),
lines AS (
    SELECT split.payer, strftime(file_date, '%Y-%m') AS month_year, fields[2] AS npi, patient_id
    FROM split
    LEFT JOIN links ON links.payer = split.payer AND member_id = fields[1]
    WHERE len(fields) = 4
        AND fields[1] <> ''
        AND regexp_full_match(fields[2], '[0-9]{10}')
        AND regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(fields[4] AS DATE) >= DATE '0001-01-01'
),
billed AS (SELECT DISTINCT *, strftime(service_date, '%Y-%m') AS month_year FROM claims),
covering AS (
    SELECT patient_id, month_year, list(DISTINCT payer ORDER BY payer) AS payers
    FROM lines
    GROUP BY ALL
)
SELECT
    claim_id, patient_id, payer, service_date, amount,
    CASE
        WHEN list_contains(payers, payer) THEN 'covered'
        WHEN payers IS NOT NULL THEN 'other_payer'
        WHEN patient_id IN (SELECT patient_id FROM member_crosswalk) THEN 'not_covered'
        ELSE 'unlinked'
    END AS coverage,
    array_to_string(payers, ',') AS covering_payers
FROM billed
SEMI JOIN lines USING (payer, month_year)
LEFT JOIN covering USING (patient_id, month_year)

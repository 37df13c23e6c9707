-- The amount billed per member and month, by provider, by payer and in all.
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
members AS (
    SELECT month_year, payer, patient_id, min(npi) AS attributed
    FROM lines
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT
        month_year, payer, attributed AS npi,
        count(DISTINCT (payer, patient_id)) AS member_count,
        count(claim_id) AS claim_count,
        ifnull(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM members
    LEFT JOIN billed USING (month_year, payer, patient_id)
    GROUP BY month_year, ROLLUP (payer, attributed)
)
SELECT *, (
    ((200 * abs(total_amount))::BIGINT + member_count) // (2 * member_count)
    * sign(total_amount) * 0.01
)::DECIMAL(28, 2) AS amount_per_member
FROM levels

-- Each good line with the link that was valid on its file date, against its member's latest link.
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM eligibility_files
),
linked AS (
    SELECT
        line_id,
        split.payer,
        file_date,
        fields[1] AS member_id,
        last(link ORDER BY linked_at, link_id) FILTER (linked_at::DATE <= file_date) AS valid,
        last(link ORDER BY linked_at, link_id) AS latest
    FROM split
    LEFT JOIN member_crosswalk link ON link.payer = split.payer AND link.member_id = fields[1]
    WHERE len(fields) = 4
        AND fields[1] <> ''
        AND regexp_full_match(fields[2], '[0-9]{10}')
        AND regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(fields[4] AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
)
SELECT
    line_id, payer, file_date, member_id, valid.link_id, valid.patient_id,
    latest.patient_id AS latest_patient_id,
    CASE
        WHEN latest.link_id IS NULL THEN 'never_linked'
        WHEN valid.link_id IS NULL THEN 'linked_later'
        WHEN valid.link_id = latest.link_id THEN 'current'
        WHEN valid.patient_id IS NOT DISTINCT FROM latest.patient_id THEN 'confirmed'
        ELSE 'corrected'
    END AS link_status
FROM linked

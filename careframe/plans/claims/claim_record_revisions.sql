-- Each claim with the version of its day's record that was current on arrival, and the newest one.
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, event_date ORDER BY created_timestamp DESC NULLS LAST, record_id
    ) AS age
    FROM source_events
),
billed AS (
    SELECT
        claim_id, payer, claim.patient_id, service_date,
        arg_min({'id': record_id, 'kind': event_type, 'cost': cost}, age)
            FILTER (version.received_at <= claim.received_at) AS known,
        arg_min({'id': record_id, 'kind': event_type, 'cost': cost}, age) AS latest
    FROM claims claim
    LEFT JOIN versions version
        ON version.patient_id = claim.patient_id AND event_date = service_date
    GROUP BY claim_id, payer, claim.patient_id, service_date
)
SELECT
    claim_id, payer, patient_id, service_date,
    known.id AS record_id,
    latest.id AS latest_record_id,
    CASE
        WHEN latest.id IS NULL THEN 'no_record'
        WHEN known.id IS NULL THEN 'recorded_later'
        WHEN known.id = latest.id THEN 'current'
        WHEN known.kind IS NOT DISTINCT FROM latest.kind
            AND known.cost IS NOT DISTINCT FROM latest.cost THEN 'restated'
        ELSE 'revised'
    END AS record_status,
    (latest.cost::DECIMAL(28, 2) - known.cost)::DECIMAL(28, 2) AS cost_change
FROM billed

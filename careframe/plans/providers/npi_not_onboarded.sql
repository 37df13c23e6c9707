-- Eligibility rows without a reference row, with the days they have waited.
SELECT *, (DATE '2024-07-01' - first_seen_date)::INT AS days_waiting
FROM eligibility_npis
ANTI JOIN reference_providers USING (npi)

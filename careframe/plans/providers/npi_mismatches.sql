-- Pairs of a reference row and a CRM row that disagree on name or specialty.
SELECT
    npi, ref_name, crm_name, ref_specialty, crm_specialty,
    if(ref_name <> crm_name, 'Name Mismatch', 'Specialty Mismatch') AS issue_type
FROM (SELECT npi, provider_name AS ref_name, specialty AS ref_specialty FROM reference_providers)
JOIN (SELECT npi, provider_name AS crm_name, specialty AS crm_specialty FROM crm_providers)
    USING (npi)
WHERE ref_name <> crm_name OR ref_specialty <> crm_specialty

SELECT p.hospital_source, p.patient_id, visits.*, charges.*, filings.*
FROM patient_latest p,
LATERAL (
    SELECT count(*) AS encounter_count, min(encounter_day) AS first_visit, max(encounter_day) AS last_visit
    FROM encounter_latest WHERE hospital_source = p.hospital_source AND patient_id = p.patient_id
) visits,
LATERAL (
    SELECT coalesce(sum(exact_amount), 0)::DOUBLE AS billed, coalesce(sum(exact_paid), 0)::DOUBLE AS paid,
           (coalesce(sum(exact_amount), 0) - coalesce(sum(exact_paid), 0))::DOUBLE AS balance,
           coalesce(list_sort(list_distinct(list(icd_code))), []) AS diagnoses
    FROM transaction_latest WHERE hospital_source = p.hospital_source AND patient_id = p.patient_id
) charges,
LATERAL (
    SELECT count(*) AS claim_count, count(*) FILTER (status = 'denied') AS denied_claims
    FROM claim_latest WHERE hospital_source = p.hospital_source AND patient_id = p.patient_id
) filings

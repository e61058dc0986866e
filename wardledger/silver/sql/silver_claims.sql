SELECT claim_id || '-' || label AS claim_key, claim_id AS src_claim_id, label AS hospital_source,
       modified_date AS src_modified_date, transaction_id, patient_id, encounter_id, provider_id, dept_id, service_date,
       claim_date, payor_id, claim_amount, paid_amount, claim_status, payor_type, deductible, coinsurance, copay,
       insert_date AS src_insert_date,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM (SELECT *, 'Hospital-' || upper(hospital_source[-1]) AS label FROM claim_versions)

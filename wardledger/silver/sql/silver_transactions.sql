SELECT transaction_id || '-' || hospital_source AS transaction_key, transaction_id AS src_transaction_id,
       hospital_source, modified_date AS src_modified_date, encounter_id, patient_id, provider_id, dept_id, claim_id,
       payor_id, visit_date, service_date, paid_date, visit_type, amount, amount_type, paid_amount, procedure_code,
       icd_code, line_of_business, medicaid_id, medicare_id, insert_date AS src_insert_date,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM transaction_versions

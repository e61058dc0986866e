SELECT patient_id || '-' || hospital_source AS patient_key, patient_id AS src_patient_id, hospital_source,
       modified_date AS src_modified_date, first_name, middle_name, last_name, dob, gender, ssn, phone_number, address,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM patient_versions

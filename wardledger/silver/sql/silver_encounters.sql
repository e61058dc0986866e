SELECT encounter_id || '-' || hospital_source AS encounter_key, encounter_id AS src_encounter_id, hospital_source,
       modified_date AS src_modified_date, patient_id, provider_id, department_id, encounter_date, encounter_type,
       procedure_code, inserted_date AS src_inserted_date,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM encounter_versions

SELECT DISTINCT npi, specialization, dept_id, last_name, first_name, provider_id AS src_provider_id, hospital_source,
       provider_id || '-' || hospital_source AS provider_id, provider_id IS NULL OR dept_id IS NULL AS is_quarantined
FROM provider_rows

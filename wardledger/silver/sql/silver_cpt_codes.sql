SELECT cpt_code, procedure_code_category, procedure_code_descriptions, code_status,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM code_versions

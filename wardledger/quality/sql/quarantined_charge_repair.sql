WITH claimed AS (
    SELECT hospital_source, transaction_id,
           CASE WHEN count(DISTINCT COLUMNS('^(encounter|patient|provider|dept|payor)_id$')) = 1
                THEN any_value(COLUMNS('^(encounter|patient|provider|dept|payor)_id$')) END
    FROM claim_latest GROUP BY hospital_source, transaction_id
), filled AS (
    SELECT t.* REPLACE (coalesce(t.encounter_id, c.encounter_id) AS encounter_id,
                        coalesce(t.patient_id, c.patient_id, e.patient_id) AS patient_id,
                        coalesce(t.provider_id, c.provider_id) AS provider_id,
                        coalesce(t.dept_id, c.dept_id) AS dept_id, coalesce(t.payor_id, c.payor_id) AS payor_id),
           t AS delivered
    FROM transaction_latest t
    LEFT JOIN claimed c USING (hospital_source, transaction_id)
    LEFT JOIN encounter_latest e
        ON e.hospital_source = t.hospital_source AND e.encounter_id = coalesce(t.encounter_id, c.encounter_id)
    WHERE t.is_quarantined
)
SELECT hospital_source, transaction_id, encounter_id, patient_id, provider_id, dept_id, payor_id,
       concat_ws(',', CASE WHEN dept_id IS DISTINCT FROM delivered.dept_id THEN 'dept_id' END,
           CASE WHEN encounter_id IS DISTINCT FROM delivered.encounter_id THEN 'encounter_id' END,
           CASE WHEN patient_id IS DISTINCT FROM delivered.patient_id THEN 'patient_id' END,
           CASE WHEN payor_id IS DISTINCT FROM delivered.payor_id THEN 'payor_id' END,
           CASE WHEN provider_id IS DISTINCT FROM delivered.provider_id THEN 'provider_id' END) AS repaired_columns,
       concat_ws(',', CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN amount_type IS NULL THEN 'amount_type' END,
           CASE WHEN dept_id IS NULL THEN 'dept_id' END, CASE WHEN encounter_id IS NULL THEN 'encounter_id' END,
           CASE WHEN paid_amount IS NULL THEN 'paid_amount' END, CASE WHEN patient_id IS NULL THEN 'patient_id' END,
           CASE WHEN payor_id IS NULL THEN 'payor_id' END, CASE WHEN procedure_code IS NULL THEN 'procedure_code' END,
           CASE WHEN provider_id IS NULL THEN 'provider_id' END) AS missing_columns,
       missing_columns = '' AS is_released
FROM filled

WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER record AS run, lead(extract_date) OVER record IS NULL AS is_last
    FROM (
        SELECT 'patients' AS entity, hospital_source, patient_id AS record_id, extract_date,
               [modified_date::TEXT, phone_number, address, is_quarantined::TEXT] AS state
        FROM patient_winners
        UNION ALL
        SELECT 'encounters', hospital_source, encounter_id, extract_date,
               [modified_date::TEXT, provider_id, department_id, encounter_date::TEXT, encounter_type,
                procedure_code::TEXT, inserted_date::TEXT, is_quarantined::TEXT]
        FROM encounter_winners
        UNION ALL
        SELECT 'transactions', hospital_source, transaction_id, extract_date,
               [modified_date::TEXT, encounter_id, patient_id, provider_id, dept_id, claim_id, payor_id,
                visit_date::TEXT, service_date::TEXT, paid_date::TEXT, visit_type, amount::TEXT, amount_type,
                paid_amount::TEXT, procedure_code::TEXT, icd_code, line_of_business, medicaid_id, medicare_id,
                insert_date::TEXT]
        FROM transaction_winners
        UNION ALL
        SELECT 'claims', hospital_source, claim_id, extract_date,
               [transaction_id, patient_id, encounter_id, provider_id, dept_id, service_date, claim_date, payor_id,
                claim_amount, paid_amount, claim_status, payor_type, deductible, coinsurance, copay,
                is_quarantined::TEXT]
        FROM claim_winners
    )
    WINDOW record AS (PARTITION BY entity, hospital_source, record_id ORDER BY extract_date)
),
merged AS (
    SELECT *, state AS kept FROM runs WHERE run = 1
    UNION ALL
    SELECT r.*,
           CASE WHEN kept IS NULL THEN r.state
                WHEN list_bool_or([pair[1] <> pair[2] FOR pair IN list_zip(kept, r.state)]) THEN NULL
                ELSE kept END
    FROM merged m JOIN runs r USING (entity, hospital_source, record_id)
    WHERE r.run = m.run + 1
)
SELECT entity, hospital_source, record_id, CASE WHEN kept IS NULL THEN 'missing' ELSE 'outdated' END AS loss
FROM merged
WHERE is_last AND kept IS DISTINCT FROM state

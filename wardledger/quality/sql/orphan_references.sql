WITH pointers AS (
    SELECT 'encounters' AS entity, hospital_source, encounter_id AS record_id,
           unnest(['patient_id', 'provider_id', 'department_id']) AS column_name,
           unnest([patient_id, provider_id, department_id]) AS missing_id
    FROM encounter_latest
    UNION ALL
    SELECT 'transactions', hospital_source, transaction_id,
           unnest(['encounter_id', 'patient_id', 'provider_id', 'dept_id']),
           unnest([encounter_id, patient_id, provider_id, dept_id])
    FROM transaction_latest
    UNION ALL
    SELECT 'claims', hospital_source, claim_id, unnest(['transaction_id', 'encounter_id', 'patient_id']),
           unnest([transaction_id, encounter_id, patient_id])
    FROM claim_latest
),
known (hospital_source, column_name, missing_id) AS (
    SELECT hospital_source, 'patient_id', patient_id FROM patient_rows
    UNION SELECT hospital_source, 'provider_id', provider_code FROM provider_rows
    UNION SELECT hospital_source, unnest(['dept_id', 'department_id']), dept_id FROM department_rows
    UNION SELECT hospital_source, 'encounter_id', encounter_id FROM encounters
    UNION SELECT hospital_source, 'transaction_id', transaction_id FROM billing_transactions
)
SELECT * FROM pointers ANTI JOIN known USING (hospital_source, column_name, missing_id) WHERE missing_id IS NOT NULL

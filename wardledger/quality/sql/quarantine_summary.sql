WITH missing AS (
    SELECT 'departments' AS entity, hospital_source, ['dept_id', 'dept_name'] AS required, to_json(r) AS content
    FROM departments r
    UNION ALL SELECT 'providers', hospital_source, ['provider_id', 'dept_id'], to_json(r) FROM providers r
    UNION ALL SELECT 'patients', hospital_source, ['patient_id', 'first_name', 'last_name', 'ssn', 'dob'], to_json(r)
    FROM patient_rows r
    UNION ALL SELECT 'encounters', hospital_source, ['encounter_id', 'encounter_date', 'encounter_type', 'patient_id'],
                     to_json(r)
    FROM encounters r
    UNION ALL SELECT 'transactions', hospital_source,
                     ['transaction_id', 'dept_id', 'encounter_id', 'patient_id', 'provider_id', 'payor_id',
                      'amount_type', 'amount', 'procedure_code', 'paid_amount'], to_json(r)
    FROM billing_transactions r
    UNION ALL SELECT 'claims', hospital_source,
                     ['claim_id', 'transaction_id', 'patient_id', 'encounter_id', 'provider_id', 'dept_id',
                      'claim_date', 'payor_id', 'claim_amount'], to_json(r)
    FROM claim_rows r
    UNION ALL SELECT 'cpt_codes', NULL, ['cpt_code', 'code_status'], to_json(r) FROM cpt_codes r
)
SELECT entity, hospital_source, column_name, count(*) AS total_rows, count(*) FILTER (nulls <> []) AS quarantined_rows,
       count(*) FILTER (list_contains(nulls, column_name)) AS null_rows,
       count(*) FILTER (nulls = [column_name]) AS sole_cause_rows
FROM (
    SELECT entity, hospital_source, unnest(required) AS column_name,
           [name FOR name IN required IF json_type(content, name) = 'NULL'] AS nulls
    FROM missing
)
GROUP BY ALL

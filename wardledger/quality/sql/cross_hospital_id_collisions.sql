WITH ids (entity, hospital_source, id) AS (
    SELECT 'departments', hospital_source, dept_id FROM department_rows
    UNION ALL SELECT 'providers', hospital_source, provider_code FROM provider_rows
    UNION ALL SELECT 'patients', hospital_source, patient_id FROM patient_rows
    UNION ALL SELECT 'encounters', hospital_source, encounter_id FROM encounters
    UNION ALL SELECT 'transactions', hospital_source, transaction_id FROM billing_transactions
    UNION ALL SELECT 'claims', hospital_source, claim_id FROM claim_rows
)
SELECT entity, count(DISTINCT id) FILTER (hospital_source = 'hos_a') AS ids_a,
       count(DISTINCT id) FILTER (hospital_source = 'hos_b') AS ids_b,
       count(DISTINCT id) FILTER (is_shared) AS shared_ids, count(*) FILTER (is_shared) AS affected_rows
FROM unnest(['departments', 'providers', 'patients', 'encounters', 'transactions', 'claims']) AS entities (entity)
LEFT JOIN (
    SELECT *, count(DISTINCT hospital_source) OVER (PARTITION BY entity, id) = 2 AS is_shared
    FROM ids
    WHERE id IS NOT NULL AND hospital_source IN ('hos_a', 'hos_b')
) USING (entity)
GROUP BY entity

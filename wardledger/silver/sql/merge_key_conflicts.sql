WITH variants AS (
    SELECT 'patients' AS entity, hospital_source, patient_id AS record_id, extract_date, to_json(r) AS content
    FROM patient_rows r
    UNION SELECT 'encounters', hospital_source, encounter_id, extract_date, to_json(r) FROM encounters r
    UNION SELECT 'transactions', hospital_source, transaction_id, extract_date, to_json(r) FROM billing_transactions r
    UNION SELECT 'claims', hospital_source, claim_id, extract_date, to_json(r) FROM claim_rows r
),
conflicts AS (
    SELECT *, count(*) OVER (PARTITION BY entity, hospital_source, record_id, extract_date) AS variant_count
    FROM variants
    WHERE hospital_source IS NOT NULL AND record_id IS NOT NULL
    QUALIFY variant_count > 1
)
SELECT entity, hospital_source, record_id, extract_date, variant_count AS variants,
       string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT entity, hospital_source, record_id, extract_date, variant_count, field.key AS name
    FROM conflicts, json_each(content) AS field
    GROUP BY ALL
    HAVING count(DISTINCT [field.value::VARCHAR]) > 1
)
GROUP BY ALL

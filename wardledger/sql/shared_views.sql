-- Views that the cross-check statements share.
-- *_rows hold delivered rows in the common model. *_ranked add parsed values and `standing`, which orders all
-- rows of an entity from the greatest down. *_winners, *_latest and *_versions build on those.
WITH
patient_rows AS (
    SELECT patient_id, 'hos_a' AS hospital_source, extract_date, modified_date, first_name, middle_name, last_name,
           dob, gender, ssn, phone_number, address
    FROM patients_a
    UNION ALL
    SELECT id, 'hos_b', extract_date, modified_date, f_name, m_name, l_name, dob, gender, ssn, phone_number, address
    FROM patients_b
),
claim_rows AS (
    SELECT * EXCLUDE (source_file),
           CASE WHEN contains(source_file, 'hospital1') THEN 'hos_a'
                WHEN contains(source_file, 'hospital2') THEN 'hos_b' END AS hospital_source
    FROM claims
),
department_rows AS (SELECT * FROM departments WHERE dept_id IS DISTINCT FROM 'DeptID'),
provider_rows AS (
    SELECT *, string_split(provider_id, '-')[2] AS provider_code, first_name || ', ' || last_name AS full_name
    FROM providers
    WHERE dept_id IS DISTINCT FROM 'DeptID'
),

patient_ranked AS (
    SELECT *, epoch_ms(dob)::DATE AS birth_day,
           patient_id IS NULL OR first_name IS NULL OR last_name IS NULL OR ssn IS NULL OR dob IS NULL
               AS is_quarantined,
           row_number() OVER (ORDER BY extract_date DESC, modified_date DESC, first_name DESC, middle_name DESC,
               last_name DESC, dob DESC, gender DESC, ssn DESC, phone_number DESC, address DESC) AS standing
    FROM patient_rows
),
encounter_ranked AS (
    SELECT *, epoch_ms(encounter_date)::DATE AS encounter_day,
           encounter_id IS NULL OR encounter_date IS NULL OR encounter_type IS NULL OR patient_id IS NULL
               AS is_quarantined,
           row_number() OVER (ORDER BY extract_date DESC, modified_date DESC, patient_id DESC, provider_id DESC,
               department_id DESC, encounter_date DESC, encounter_type DESC, procedure_code DESC,
               inserted_date DESC) AS standing
    FROM encounters
),
transaction_ranked AS (
    SELECT *, epoch_ms(service_date)::DATE AS service_day, epoch_ms(paid_date)::DATE AS paid_day,
           TRY_CAST(amount AS DECIMAL(24, 2)) AS exact_amount,
           TRY_CAST(paid_amount AS DECIMAL(24, 2)) AS exact_paid,
           transaction_id IS NULL OR dept_id IS NULL OR encounter_id IS NULL OR patient_id IS NULL
               OR provider_id IS NULL OR payor_id IS NULL OR amount_type IS NULL OR amount IS NULL
               OR procedure_code IS NULL OR paid_amount IS NULL AS is_quarantined,
           row_number() OVER (ORDER BY extract_date DESC, modified_date DESC, encounter_id DESC, patient_id DESC,
               provider_id DESC, dept_id DESC, claim_id DESC, payor_id DESC, visit_date DESC, service_date DESC,
               paid_date DESC, visit_type DESC, amount DESC, amount_type DESC, paid_amount DESC,
               procedure_code DESC, icd_code DESC, line_of_business DESC, medicaid_id DESC, medicare_id DESC,
               insert_date DESC) AS standing
    FROM billing_transactions
),
claim_ranked AS (
    SELECT * EXCLUDE (amounts, days), lower(trim(claim_status, ' ')) AS status,
           amounts[1] AS exact_amount, amounts[2] AS exact_paid, amounts[3] AS exact_deductible,
           amounts[4] AS exact_coinsurance, amounts[5] AS exact_copay,
           days[1] AS modified_day, days[2] AS service_day, days[3] AS claim_day,
           claim_id IS NULL OR transaction_id IS NULL OR patient_id IS NULL OR encounter_id IS NULL
               OR provider_id IS NULL OR dept_id IS NULL OR claim_date IS NULL OR payor_id IS NULL
               OR claim_amount IS NULL AS is_quarantined,
           row_number() OVER (ORDER BY extract_date DESC, modified_date DESC, transaction_id DESC, patient_id DESC,
               encounter_id DESC, provider_id DESC, dept_id DESC, service_date DESC, claim_date DESC, payor_id DESC,
               claim_amount DESC, paid_amount DESC, claim_status DESC, payor_type DESC, deductible DESC,
               coinsurance DESC, copay DESC, insert_date DESC) AS standing
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]{1,12}(\.[0-9]+)? *')
                     THEN TRY_CAST(text AS DECIMAL(24, 2)) END
                FOR text IN [claim_amount, paid_amount, deductible, coinsurance, copay]] AS amounts,
               [CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(text) >= '0001'
                     THEN TRY_CAST(text AS DATE) END
                FOR text IN [modified_date, service_date, claim_date]] AS days
        FROM claim_rows
    )
),
code_ranked AS (
    SELECT *, cpt_code IS NULL OR code_status IS NULL AS is_quarantined,
           row_number() OVER (ORDER BY extract_date DESC, procedure_code_category DESC,
               procedure_code_descriptions DESC, code_status DESC) AS standing
    FROM cpt_codes
),

patient_winners AS (
    SELECT DISTINCT ON (hospital_source, patient_id, extract_date) * FROM patient_ranked
    WHERE patient_id IS NOT NULL ORDER BY standing
),
encounter_winners AS (
    SELECT DISTINCT ON (hospital_source, encounter_id, extract_date) * FROM encounter_ranked
    WHERE encounter_id IS NOT NULL ORDER BY standing
),
transaction_winners AS (
    SELECT DISTINCT ON (hospital_source, transaction_id, extract_date) * FROM transaction_ranked
    WHERE transaction_id IS NOT NULL ORDER BY standing
),
claim_winners AS (
    SELECT DISTINCT ON (hospital_source, claim_id, extract_date) * FROM claim_ranked
    WHERE claim_id IS NOT NULL AND hospital_source IS NOT NULL ORDER BY standing
),
code_winners AS (
    SELECT DISTINCT ON (cpt_code, extract_date) * FROM code_ranked WHERE cpt_code IS NOT NULL ORDER BY standing
),

patient_latest AS (SELECT DISTINCT ON (hospital_source, patient_id) * FROM patient_winners ORDER BY standing),
encounter_latest AS (SELECT DISTINCT ON (hospital_source, encounter_id) * FROM encounter_winners ORDER BY standing),
transaction_latest AS (
    SELECT DISTINCT ON (hospital_source, transaction_id) * FROM transaction_winners ORDER BY standing
),
claim_latest AS (SELECT DISTINCT ON (hospital_source, claim_id) * FROM claim_winners ORDER BY standing),
code_latest AS (SELECT DISTINCT ON (cpt_code) * FROM code_winners ORDER BY standing),

-- A version lasts from its extract_date until expired_on, which is null while it is current.
patient_versions AS (
    SELECT * EXCLUDE (standing),
           lead(extract_date) OVER (PARTITION BY hospital_source, patient_id ORDER BY extract_date) AS expired_on
    FROM (
        SELECT * FROM patient_winners
        QUALIFY (address, phone_number, modified_date, is_quarantined) IS DISTINCT FROM
            lag((address, phone_number, modified_date, is_quarantined))
                OVER (PARTITION BY hospital_source, patient_id ORDER BY extract_date)
    )
    UNION ALL
    SELECT DISTINCT * EXCLUDE (standing), NULL FROM patient_ranked WHERE patient_id IS NULL
),
encounter_versions AS (
    SELECT * EXCLUDE (standing, state),
           lead(extract_date) OVER (PARTITION BY hospital_source, encounter_id ORDER BY extract_date) AS expired_on
    FROM (
        SELECT *, (modified_date, provider_id, department_id, encounter_date, encounter_type, procedure_code,
                   inserted_date, is_quarantined) AS state
        FROM encounter_winners
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY hospital_source, encounter_id ORDER BY extract_date)
    )
    UNION ALL
    SELECT DISTINCT * EXCLUDE (standing), NULL FROM encounter_ranked WHERE encounter_id IS NULL
),
transaction_versions AS (
    SELECT * EXCLUDE (standing, state),
           lead(extract_date) OVER (PARTITION BY hospital_source, transaction_id ORDER BY extract_date) AS expired_on
    FROM (
        SELECT *, (modified_date, encounter_id, patient_id, provider_id, dept_id, claim_id, payor_id, visit_date,
                   service_date, paid_date, visit_type, amount, amount_type, paid_amount, procedure_code, icd_code,
                   line_of_business, medicaid_id, medicare_id, insert_date) AS state
        FROM transaction_winners
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY hospital_source, transaction_id ORDER BY extract_date)
    )
    UNION ALL
    SELECT DISTINCT * EXCLUDE (standing), NULL FROM transaction_ranked WHERE transaction_id IS NULL
),
claim_versions AS (
    SELECT * EXCLUDE (standing, state),
           lead(extract_date) OVER (PARTITION BY hospital_source, claim_id ORDER BY extract_date) AS expired_on
    FROM (
        SELECT *, (transaction_id, patient_id, encounter_id, provider_id, dept_id, service_date, claim_date, payor_id,
                   claim_amount, paid_amount, claim_status, payor_type, deductible, coinsurance, copay) AS state
        FROM claim_winners
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hospital_source, claim_id ORDER BY extract_date)
    )
    UNION ALL
    SELECT DISTINCT * EXCLUDE (standing), NULL FROM claim_ranked WHERE claim_id IS NULL OR hospital_source IS NULL
),
code_versions AS (
    SELECT * EXCLUDE (standing, state),
           lead(extract_date) OVER (PARTITION BY cpt_code ORDER BY extract_date) AS expired_on
    FROM (
        SELECT *, (procedure_code_category, procedure_code_descriptions, code_status) AS state FROM code_winners
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cpt_code ORDER BY extract_date)
    )
    UNION ALL
    SELECT * EXCLUDE (standing), NULL FROM code_ranked WHERE cpt_code IS NULL
),

live_lines AS (
    SELECT *, file_path[18] AS hospital, split_part(file_path, '/', 3) AS table_name,
           table_name || '_h' || hospital AS bronze_table,
           CASE WHEN NOT file_path LIKE '%0000.json'
                THEN try_strptime(regexp_extract(file_path, '[/_]([0-9]{8})\.json$', 1), '%d%m%Y')::DATE
           END AS file_date,
           CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END
               AS object
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'landing/hospital-[ab]/[^/]*/[^/]*\.json')
),
landed_fields AS (
    SELECT DISTINCT ON (line_id, field.key) line_id, bronze_table, field.key AS field_name, field.value,
           field.type AS kind
    FROM live_lines, json_each(object) AS field
    ORDER BY field.id DESC
),
declared_fields AS (
    SELECT bronze_table, field_name,
           CASE WHEN field_name IN ('Amount', 'PaidAmount') THEN 'double'
                WHEN field_name LIKE '%Date' OR field_name IN ('DOB', 'NPI', 'ProcedureCode') THEN 'bigint'
                ELSE 'string' END AS declared_type,
           field_name = names[1] AS is_id
    FROM (VALUES
        (['departments_ha', 'departments_hb'], ['DeptID', 'Name']),
        (['providers_ha', 'providers_hb'], ['ProviderID', 'FirstName', 'LastName', 'Specialization', 'DeptID', 'NPI']),
        (['patients_ha'], ['PatientID', 'ModifiedDate', 'FirstName', 'MiddleName', 'LastName', 'DOB', 'Gender', 'SSN',
                           'PhoneNumber', 'Address']),
        (['patients_hb'], ['ID', 'ModifiedDate', 'F_Name', 'M_Name', 'L_Name', 'DOB', 'Gender', 'SSN', 'PhoneNumber',
                           'Address']),
        (['encounters_ha', 'encounters_hb'],
         ['EncounterID', 'ModifiedDate', 'PatientID', 'ProviderID', 'DepartmentID', 'EncounterDate', 'EncounterType',
          'ProcedureCode', 'InsertedDate']),
        (['transactions_ha', 'transactions_hb'],
         ['TransactionID', 'ModifiedDate', 'EncounterID', 'PatientID', 'ProviderID', 'DeptID', 'ClaimID', 'PayorID',
          'VisitDate', 'ServiceDate', 'PaidDate', 'VisitType', 'Amount', 'AmountType', 'PaidAmount', 'ProcedureCode',
          'ICDCode', 'LineOfBusiness', 'MedicaidID', 'MedicareID', 'InsertDate'])
    ) AS declared (tables, names), unnest(tables) AS t (bronze_table), unnest(names) AS n (field_name)
),
good_lines AS (
    SELECT line_id, any_value(live_lines) AS line,
           map_from_entries(list((field_name, value ->> '$')) FILTER (field_name IS NOT NULL)) AS field
    FROM live_lines
    LEFT JOIN landed_fields USING (line_id, bronze_table)
    LEFT JOIN declared_fields USING (bronze_table, field_name)
    WHERE object IS NOT NULL
    GROUP BY line_id
    HAVING bool_and(CASE
        WHEN declared_type IS NULL OR declared_type = 'string' OR kind = 'NULL' THEN true
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
        WHEN declared_type = 'double' THEN true
        ELSE coalesce(TRY_CAST(value ->> '$' AS BIGINT) = TRY_CAST(value ->> '$' AS DECIMAL(38, 18)), false)
    END)
)

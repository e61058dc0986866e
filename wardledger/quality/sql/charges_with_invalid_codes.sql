WITH charges AS (
    SELECT hospital_source, transaction_id, amount,
           repeat('0', 5 - length(procedure_code::VARCHAR)) || procedure_code AS cpt_code,
           coalesce((SELECT max(c.extract_date) FROM cpt_codes c WHERE c.extract_date <= service_day),
                    (SELECT min(extract_date) FROM cpt_codes)) AS edition_date
    FROM transaction_latest
    WHERE procedure_code IS NOT NULL AND service_date IS NOT NULL
)
SELECT hospital_source, transaction_id, charges.cpt_code, edition_date,
       CASE WHEN c.cpt_code IS NULL THEN 'unknown' ELSE 'retired' END AS reason, amount
FROM charges LEFT JOIN code_winners c ON c.cpt_code = charges.cpt_code AND c.extract_date = edition_date
WHERE c.cpt_code IS NULL OR lower(trim(code_status, ' ')) = 'retired'

SELECT hospital_source, dept_id,
       row_number() OVER (PARTITION BY hospital_source, dept_id ORDER BY sum(exact_amount) DESC, procedure_code)
           ::INTEGER AS billed_rank,
       procedure_code, procedure_code_descriptions AS description, count(*) AS transaction_count,
       sum(exact_amount)::DOUBLE AS billed
FROM transaction_latest
LEFT JOIN code_latest ON cpt_code = repeat('0', 5 - length(procedure_code::VARCHAR)) || procedure_code
WHERE dept_id IS NOT NULL AND procedure_code IS NOT NULL AND exact_amount IS NOT NULL
GROUP BY hospital_source, dept_id, procedure_code, description
QUALIFY billed_rank <= 5

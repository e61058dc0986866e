SELECT hospital_source, coalesce(procedure_code_category, 'Unknown') AS category, line_of_business,
       count(*) AS transaction_count, count(DISTINCT procedure_code) AS code_count,
       coalesce(sum(exact_amount), 0)::DOUBLE AS billed, coalesce(sum(exact_paid), 0)::DOUBLE AS paid
FROM transaction_latest
LEFT JOIN code_latest ON cpt_code = repeat('0', 5 - length(procedure_code::VARCHAR)) || procedure_code
GROUP BY ALL

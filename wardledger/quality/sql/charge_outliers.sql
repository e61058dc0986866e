WITH charges AS (SELECT * FROM transaction_latest WHERE exact_amount > 0),
prices AS (
    SELECT procedure_code, count(*) AS code_charges, list_sort(list(exact_amount))[(count(*) + 1) // 2] AS middle
    FROM charges
    GROUP BY procedure_code
)
SELECT hospital_source, transaction_id, provider_id, procedure_code, amount, code_charges,
       middle::DOUBLE AS median_amount, exact_amount / middle AS times_median
FROM charges JOIN prices USING (procedure_code)
WHERE code_charges >= 5 AND exact_amount > 5 * middle

SELECT hospital_source, icd_code, count(*) AS estimated_charges,
       sum(count(*)) OVER (PARTITION BY hospital_source)::BIGINT AS hospital_charges
FROM transaction_latest
WHERE icd_code IS NOT NULL
GROUP BY hospital_source, icd_code
QUALIFY 200 * estimated_charges >= hospital_charges

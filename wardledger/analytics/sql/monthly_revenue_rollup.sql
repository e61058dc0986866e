SELECT CASE grouping(hospital_source, dept_id, service_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'department' WHEN 3 THEN 'hospital' ELSE 'total' END AS rollup_level,
       hospital_source, dept_id, service_month, count(*) AS transaction_count, count(DISTINCT patient) AS patient_count,
       coalesce(sum(exact_amount), 0)::DOUBLE AS billed, coalesce(sum(exact_paid), 0)::DOUBLE AS paid,
       paid / nullif(billed, 0) AS collection_rate
FROM (
    SELECT *, date_trunc('month', service_day)::DATE AS service_month, patient_id || hospital_source AS patient
    FROM transaction_latest
)
GROUP BY ROLLUP (hospital_source, dept_id, service_month)

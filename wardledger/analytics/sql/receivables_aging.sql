SELECT hospital_source, payor_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 120 THEN '91-120' ELSE 'over 120' END AS age_bucket,
       count(*) AS open_charges, sum(owed)::DOUBLE AS balance,
       sum(owed) / sum(sum(owed)) OVER (PARTITION BY hospital_source, payor_id) AS payor_share
FROM (
    SELECT *, coalesce(exact_amount, 0) - coalesce(exact_paid, 0) AS owed, DATE '2026-01-01' - service_day AS age
    FROM transaction_latest
)
WHERE owed > 0
GROUP BY hospital_source, payor_id, age_bucket

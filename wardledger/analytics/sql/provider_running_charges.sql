SELECT hospital_source, transaction_id, provider_id, service_day, amount,
       sum(exact_amount) OVER (provider ORDER BY service_day, transaction_id)::DOUBLE AS running_billed,
       sum(exact_amount) OVER (provider ORDER BY service_day RANGE INTERVAL 29 DAYS PRECEDING)::DOUBLE AS billed_30_days
FROM transaction_latest
WHERE provider_id IS NOT NULL AND service_day IS NOT NULL AND exact_amount IS NOT NULL
WINDOW provider AS (PARTITION BY hospital_source, provider_id)

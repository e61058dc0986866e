SELECT hospital_source, transaction_id, min(transaction_id) OVER alike AS original_id, amount,
       count(*) OVER alike AS group_size
FROM transaction_latest
WHERE exact_amount > 0 AND patient_id IS NOT NULL AND provider_id IS NOT NULL AND procedure_code IS NOT NULL
  AND service_day IS NOT NULL
WINDOW alike AS (PARTITION BY hospital_source, patient_id, provider_id, procedure_code, service_day, exact_amount)
QUALIFY transaction_id <> original_id

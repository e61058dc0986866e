SELECT hospital_source, transaction_id, claim_id, payor_id, amount, service_day + 90 AS deadline,
       deadline - DATE '2026-01-01' AS days_left
FROM transaction_latest
ANTI JOIN claim_rows AS by_charge USING (hospital_source, transaction_id)
ANTI JOIN claim_rows AS by_claim USING (hospital_source, claim_id)
ANTI JOIN (FROM claim_rows WHERE hospital_source IS NULL) AS unlabelled USING (transaction_id, claim_id)
WHERE claim_id IS NOT NULL AND service_day IS NOT NULL AND exact_amount > 0 AND coalesce(exact_paid, 0) = 0

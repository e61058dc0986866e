SELECT hospital_source, encounter_id, patient_id, provider_id, department_id, encounter_day,
       DATE '2026-01-01' - encounter_day AS days_unbilled
FROM encounter_latest
ANTI JOIN (SELECT * FROM transaction_latest WHERE exact_amount > 0) USING (hospital_source, encounter_id)
WHERE days_unbilled > 30

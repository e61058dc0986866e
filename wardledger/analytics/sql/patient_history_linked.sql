SELECT p.hospital_source, p.patient_id, e.encounter_id, t.transaction_id, c.claim_id,
       first_name || ', ' || last_name AS patient_fullname, encounter_day AS encounter_date, encounter_type,
       t.amount AS amount_billed, t.paid_amount, claim_status, c.exact_paid::DOUBLE AS claim_paid_amount
FROM patient_latest p
LEFT JOIN encounter_latest e ON e.hospital_source = p.hospital_source AND e.patient_id = p.patient_id
LEFT JOIN transaction_latest t ON t.hospital_source = p.hospital_source AND t.encounter_id = e.encounter_id
LEFT JOIN claim_latest c ON c.hospital_source = p.hospital_source AND c.transaction_id = t.transaction_id

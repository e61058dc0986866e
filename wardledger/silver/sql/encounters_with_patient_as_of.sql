SELECT DISTINCT ON (e.hospital_source, e.encounter_id)
       e.hospital_source, e.encounter_id, e.patient_id, e.encounter_day, p.modified_date AS patient_modified_date,
       p.address, p.phone_number
FROM encounter_latest e
LEFT JOIN patient_ranked p
  ON p.hospital_source = e.hospital_source AND p.patient_id = e.patient_id
 AND epoch_ms(p.modified_date)::DATE <= e.encounter_day
ORDER BY p.modified_date DESC, p.standing

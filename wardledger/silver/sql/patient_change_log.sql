SELECT * FROM (
    SELECT b.hospital_source, b.patient_id, b.extract_date,
           unnest(['first_name', 'middle_name', 'last_name', 'dob', 'gender', 'ssn', 'phone_number', 'address'])
               AS field_name,
           unnest([a.first_name, a.middle_name, a.last_name, a.dob::VARCHAR, a.gender, a.ssn, a.phone_number,
                   a.address]) AS old_value,
           unnest([b.first_name, b.middle_name, b.last_name, b.dob::VARCHAR, b.gender, b.ssn, b.phone_number,
                   b.address]) AS new_value,
           v.patient_id IS NULL AS is_untracked
    FROM patient_winners b
    ASOF JOIN patient_winners a
      ON a.hospital_source = b.hospital_source AND a.patient_id = b.patient_id AND b.extract_date > a.extract_date
    LEFT JOIN patient_versions v
      ON v.hospital_source = b.hospital_source AND v.patient_id = b.patient_id AND v.extract_date = b.extract_date
)
WHERE old_value IS DISTINCT FROM new_value

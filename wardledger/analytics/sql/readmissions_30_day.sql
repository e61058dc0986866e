WITH stays AS (
    SELECT * FROM encounter_latest
    WHERE lower(trim(encounter_type, ' ')) = 'inpatient' AND patient_id IS NOT NULL AND encounter_day IS NOT NULL
)
SELECT hospital_source, department_id, count(*) AS admissions, count(gap) AS readmitted,
       readmitted / admissions AS readmission_rate, avg(gap) AS mean_days_to_return
FROM stays a,
LATERAL (
    SELECT min(b.encounter_day - a.encounter_day) AS gap FROM stays b
    WHERE b.hospital_source = a.hospital_source AND b.patient_id = a.patient_id
      AND b.encounter_day - a.encounter_day BETWEEN 1 AND 30
)
GROUP BY hospital_source, department_id

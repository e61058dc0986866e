WITH RECURSIVE
people AS (
    SELECT patient_id || '-' || hospital_source AS patient_key, birth_day,
           regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
    FROM patient_latest
),
links AS (
    SELECT a.patient_key AS near, b.patient_key AS far FROM people a JOIN people b USING (ssn)
    WHERE length(ssn) = 9 AND trim(ssn, ssn[1]) <> ''
    UNION
    SELECT a.patient_key, b.patient_key FROM people a JOIN people b USING (phone, birth_day)
    WHERE length(phone) = 10 AND trim(phone, phone[1]) <> ''
),
stays AS (
    SELECT hospital_source, encounter_id, patient_id || '-' || hospital_source AS patient_key, encounter_day
    FROM encounter_latest
    WHERE lower(trim(encounter_type, ' ')) = 'inpatient' AND patient_id IS NOT NULL AND encounter_day IS NOT NULL
),
same_person AS (
    SELECT patient_key, patient_key AS other_key FROM stays
    UNION
    SELECT patient_key, far FROM same_person JOIN links ON near = other_key
)
SELECT hospital_source, count(*) AS admissions, count(*) FILTER (here) AS readmitted_here,
       count(*) FILTER (elsewhere) AS readmitted_elsewhere, count(*) FILTER (here OR elsewhere) AS readmitted,
       readmitted / admissions AS readmission_rate
FROM (
    SELECT a.hospital_source, bool_or(b.hospital_source = a.hospital_source) AS here,
           bool_or(b.hospital_source <> a.hospital_source) AS elsewhere
    FROM stays a
    JOIN same_person USING (patient_key)
    LEFT JOIN stays b ON b.patient_key = other_key AND b.encounter_day - a.encounter_day BETWEEN 1 AND 30
    GROUP BY a.hospital_source, a.encounter_id
)
GROUP BY hospital_source

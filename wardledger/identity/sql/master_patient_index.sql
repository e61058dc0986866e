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
reachable AS (
    SELECT patient_key, patient_key AS reached FROM people
    UNION
    SELECT patient_key, far FROM reachable JOIN links ON near = reached
)
SELECT patient_key, min(reached) AS master_key, count(*) AS registration_count,
       count(DISTINCT reached[-1]) AS hospital_count
FROM reachable
GROUP BY patient_key

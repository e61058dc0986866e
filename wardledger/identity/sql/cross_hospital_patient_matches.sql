WITH people AS (
    SELECT hospital_source, patient_id, birth_day, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits,
           lower(nullif(trim(first_name, ' '), '')) || ' ' || lower(nullif(trim(last_name, ' '), '')) AS name
    FROM patient_latest
),
-- levenshtein counts bytes, so each pair's characters are first mapped to one-byte ones.
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.name AS name_a, b.name AS name_b,
           coalesce(a.digits = b.digits AND length(a.digits) = 9, false) AS same_ssn,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS one_byte
    FROM people a JOIN people b USING (birth_day)
    WHERE a.hospital_source = 'hos_a' AND b.hospital_source = 'hos_b'
)
SELECT patient_id_a, patient_id_b,
       levenshtein(translate(name_a, used, one_byte), translate(name_b, used, one_byte))::INTEGER AS name_distance,
       same_ssn
FROM pairs
WHERE name_distance <= 2

WITH delivered AS (
    SELECT DISTINCT *,
           encounter_id IS NULL OR encounter_date IS NULL OR encounter_type IS NULL OR patient_id IS NULL
               AS is_quarantined
    FROM (FROM encounters UNION ALL BY NAME FROM encounter_full_extracts)
), sightings AS (
    SELECT DISTINCT ON (hospital_source, encounter_id, extract_date) *, false AS is_absent
    FROM delivered WHERE encounter_id IS NOT NULL
    ORDER BY modified_date DESC, patient_id DESC, provider_id DESC, department_id DESC, encounter_date DESC,
             encounter_type DESC, procedure_code DESC, inserted_date DESC
), absences AS (
    SELECT hospital_source, encounter_id, extract_date, true AS is_absent
    FROM (SELECT DISTINCT hospital_source, encounter_id FROM sightings)
    JOIN (SELECT DISTINCT hospital_source, extract_date FROM encounter_full_extracts) USING (hospital_source)
    ANTI JOIN sightings USING (hospital_source, encounter_id, extract_date)
), turns AS (
    SELECT *, (modified_date, provider_id, department_id, encounter_date, encounter_type, procedure_code,
               inserted_date, is_quarantined, is_absent) AS state
    FROM (FROM sightings UNION ALL BY NAME FROM absences)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hospital_source, encounter_id ORDER BY extract_date)
), versions AS (
    SELECT *, lead(extract_date) OVER by_run AS expired_on, lead(is_absent) OVER by_run AS is_deleted
    FROM turns
    WINDOW by_run AS (PARTITION BY hospital_source, encounter_id ORDER BY extract_date)
    QUALIFY NOT is_absent
    UNION ALL BY NAME
    SELECT * FROM delivered WHERE encounter_id IS NULL
)
SELECT encounter_id || '-' || hospital_source AS encounter_key, encounter_id AS src_encounter_id, hospital_source,
       modified_date AS src_modified_date, patient_id, provider_id, department_id, encounter_date, encounter_type,
       procedure_code, inserted_date AS src_inserted_date,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current, coalesce(is_deleted, false) AS is_deleted
FROM versions

-- An inserted winner lasts until the first later winner that differs from it; the winner after that is inserted.
WITH RECURSIVE
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hospital_source, encounter_id ORDER BY extract_date) AS run
    FROM encounter_winners
),
lifetimes AS (
    SELECT a.standing, a.hospital_source, a.encounter_id, a.run, min(b.run) AS expiring_run,
           min(b.extract_date) AS expired_on
    FROM numbered a
    LEFT JOIN numbered b
      ON a.hospital_source = b.hospital_source AND a.encounter_id = b.encounter_id AND a.run < b.run
     AND (a.modified_date <> b.modified_date OR a.provider_id <> b.provider_id OR a.department_id <> b.department_id
          OR a.encounter_date <> b.encounter_date OR a.encounter_type <> b.encounter_type
          OR a.procedure_code <> b.procedure_code OR a.inserted_date <> b.inserted_date
          OR a.is_quarantined <> b.is_quarantined)
    GROUP BY ALL
),
inserted AS (
    SELECT * FROM lifetimes WHERE run = 1
    UNION ALL
    SELECT l.* FROM inserted i JOIN lifetimes l USING (hospital_source, encounter_id) WHERE l.run = i.expiring_run + 1
)
SELECT encounter_id || '-' || hospital_source AS encounter_key, encounter_id AS src_encounter_id, hospital_source,
       modified_date AS src_modified_date, patient_id, provider_id, department_id, encounter_date, encounter_type,
       procedure_code, inserted_date AS src_inserted_date,
       is_quarantined, extract_date + INTERVAL 5 HOUR AS inserted_date, expired_on + INTERVAL 5 HOUR AS modified_date,
       expired_on IS NULL AS is_current
FROM (
    SELECT w.* EXCLUDE (standing), expired_on FROM encounter_winners w JOIN inserted USING (standing)
    UNION ALL
    SELECT * FROM encounter_versions WHERE encounter_id IS NULL
)

WITH delivered AS (
    SELECT 'patients' AS entity, hospital_source, extract_date, patient_id AS id, modified_date FROM patient_rows
    UNION ALL SELECT 'encounters', hospital_source, extract_date, encounter_id, modified_date FROM encounters
    UNION ALL SELECT 'transactions', hospital_source, extract_date, transaction_id, modified_date
    FROM billing_transactions
),
judged AS (
    SELECT *,
           (SELECT max(extract_date) FROM delivered e
            WHERE e.entity = d.entity AND e.hospital_source = d.hospital_source AND e.extract_date < d.extract_date)
               AS cut_off,
           EXISTS (FROM delivered e
                   WHERE e.entity = d.entity AND e.hospital_source = d.hospital_source AND e.id = d.id
                     AND e.extract_date < d.extract_date AND e.modified_date > d.modified_date) AS is_stale
    FROM delivered d
)
SELECT entity, hospital_source, extract_date, count(*) AS row_count, count(*) - count(modified_date) AS undated_rows,
       count(*) FILTER (epoch_ms(modified_date) <= cut_off) AS late_rows,
       max(cut_off - epoch_ms(modified_date)::DATE) FILTER (epoch_ms(modified_date) <= cut_off) AS max_days_late,
       count(*) FILTER (is_stale) AS stale_rows
FROM judged
GROUP BY ALL

SELECT hospital_source, payor_type,
       CASE WHEN age_code >= 650000 THEN '65+' WHEN age_code >= 450000 THEN '45-64' WHEN age_code >= 180000 THEN '18-44'
            WHEN age_code >= 0 THEN '0-17' ELSE 'unknown' END AS age_band,
       count(*) AS claim_count, coalesce(sum(exact_paid), 0)::DOUBLE AS payor_paid, sum(owed)::DOUBLE AS patient_owed,
       sum(owed) / nullif(sum(owed + coalesce(exact_paid, 0)), 0) AS patient_share
FROM (
    SELECT *, strftime(service_day, '%Y%m%d')::INTEGER - strftime(birth_day, '%Y%m%d')::INTEGER AS age_code,
           coalesce(exact_deductible, 0) + coalesce(exact_coinsurance, 0) + coalesce(exact_copay, 0) AS owed
    FROM claim_latest LEFT JOIN patient_latest USING (hospital_source, patient_id)
    WHERE status = 'approved'
)
GROUP BY ALL

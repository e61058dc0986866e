SELECT hospital_source, as_of_date, transaction_count, billed::DOUBLE AS billed, paid::DOUBLE AS paid,
       (billed - paid)::DOUBLE AS outstanding,
       (billed - paid - lag(billed - paid) OVER (PARTITION BY hospital_source ORDER BY as_of_date))::DOUBLE
           AS outstanding_change
FROM (
    SELECT h.hospital_source, as_of_date, count(transaction_id) AS transaction_count,
           coalesce(sum(exact_amount), 0) AS billed, coalesce(sum(exact_paid), 0) AS paid
    FROM (SELECT DISTINCT hospital_source FROM billing_transactions) h
    JOIN (SELECT DISTINCT extract_date AS as_of_date FROM billing_transactions) ON true
    LEFT JOIN transaction_versions v
      ON v.hospital_source = h.hospital_source AND transaction_id IS NOT NULL AND extract_date <= as_of_date
     AND (expired_on IS NULL OR expired_on > as_of_date)
    GROUP BY ALL
)

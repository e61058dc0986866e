SELECT hospital_source, patient_id, payor_id, charged::DOUBLE AS billed, received::DOUBLE AS paid,
       least(received, received - charged)::DOUBLE AS credit, last_paid_day
FROM (
    SELECT hospital_source, patient_id, payor_id, coalesce(sum(exact_amount), 0) AS charged,
           coalesce(sum(exact_paid), 0) AS received, max(paid_day) AS last_paid_day
    FROM transaction_latest
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
WHERE received > charged AND received > 0

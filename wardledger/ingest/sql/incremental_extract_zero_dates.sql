SELECT claim_id, source_file, transaction_id, claim_status, claim_amount, paid_amount,
       TRY_CAST(modified_date AS DATE) AS modified_day, max(modified_day) OVER () AS next_watermark
FROM claims
WHERE regexp_full_match(modified_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND modified_day > DATE '2025-12-01'

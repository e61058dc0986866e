WITH moments AS (
    SELECT DISTINCT ON (hospital_source, transaction_id, modified_date) * FROM transaction_ranked
    WHERE transaction_id IS NOT NULL AND modified_date IS NOT NULL
    ORDER BY standing
),
starts AS (
    SELECT * FROM moments
    QUALIFY (amount, paid_amount, payor_id) IS DISTINCT FROM
        lag((amount, paid_amount, payor_id)) OVER (PARTITION BY hospital_source, transaction_id ORDER BY modified_date)
)
SELECT hospital_source, transaction_id, row_number() OVER in_time AS version_number, amount, paid_amount, payor_id,
       epoch_ms(modified_date) AS valid_from, epoch_ms(lead(modified_date) OVER in_time) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY hospital_source, transaction_id ORDER BY modified_date)

WITH delivered AS (
    SELECT hospital_source, extract_date, count(*) AS source_rows, count(DISTINCT t) AS distinct_rows,
           count(DISTINCT t) FILTER (transaction_id IS NULL) AS null_key_rows, count(DISTINCT transaction_id) AS keys
    FROM billing_transactions t
    GROUP BY ALL
),
merged AS (
    SELECT hospital_source, extract_date, count(*) FILTER (is_first) AS new, count(*) FILTER (NOT is_first) AS changed
    FROM (
        SELECT *, extract_date = min(extract_date) OVER (PARTITION BY hospital_source, transaction_id) AS is_first
        FROM transaction_versions
        WHERE transaction_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT hospital_source, extract_date, source_rows, source_rows - distinct_rows AS repeated_rows, null_key_rows,
       distinct_rows - null_key_rows - keys AS superseded_rows, coalesce(new, 0) AS new_keys,
       coalesce(changed, 0) AS changed_keys, keys - new_keys - changed_keys AS unchanged_keys
FROM delivered LEFT JOIN merged USING (hospital_source, extract_date)

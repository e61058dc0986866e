WITH earlier AS (
    SELECT DISTINCT ON (hospital_source, transaction_id) * FROM transaction_winners
    WHERE extract_date < (SELECT max(extract_date) FROM billing_transactions)
    ORDER BY standing
)
SELECT hospital_source, provider_id, count(*) FILTER (sign = 1) AS transaction_count,
       coalesce(sum(exact_amount) FILTER (sign = 1), 0)::DOUBLE AS billed,
       coalesce(sum(exact_paid) FILTER (sign = 1), 0)::DOUBLE AS paid, sum(sign)::BIGINT AS count_change,
       coalesce(sum(sign * exact_amount), 0)::DOUBLE AS billed_change,
       coalesce(sum(sign * exact_paid), 0)::DOUBLE AS paid_change
FROM (SELECT *, 1 AS sign FROM transaction_latest UNION ALL SELECT *, -1 FROM earlier)
GROUP BY ALL

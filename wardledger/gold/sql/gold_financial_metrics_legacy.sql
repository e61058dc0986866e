SELECT count(DISTINCT t.transaction_id) AS total_transactions, sum(t.exact_amount)::DOUBLE AS total_amount_billed,
       sum(t.exact_paid)::DOUBLE AS total_amount_received, count(DISTINCT c.claim_id) AS total_claims,
       count(DISTINCT c.claim_id) FILTER (claim_status = 'Approved') AS approved_claims,
       (sum(t.exact_amount) - sum(t.exact_paid))::DOUBLE AS outstanding_balance,
       ((approved_claims * 20000 + total_claims) // nullif(2 * total_claims, 0)) / 100 AS claims_ratio
FROM transaction_versions t LEFT JOIN claim_versions c USING (transaction_id)

SELECT hospital_source, transaction_id, coalesce(any_value(t.exact_amount), 0)::DOUBLE AS billed,
       coalesce(any_value(t.exact_paid), 0)::DOUBLE AS received, count(c.claim_id) AS claim_count,
       coalesce(sum(c.exact_amount), 0)::DOUBLE AS claimed, coalesce(sum(c.exact_paid), 0)::DOUBLE AS claim_paid,
       CASE WHEN count(t.standing) = 0 THEN 'no_transaction'
            WHEN claim_count = 0 AND count(t.claim_id) = 0 THEN 'not_claimed'
            WHEN claim_count = 0 THEN 'claim_missing'
            WHEN claim_count > 1 THEN 'several_claims'
            WHEN billed <> claimed THEN 'amount_differs'
            WHEN received <> claim_paid THEN 'payment_differs'
            ELSE 'matched' END AS outcome
FROM transaction_latest t FULL JOIN claim_latest c USING (hospital_source, transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY hospital_source, transaction_id

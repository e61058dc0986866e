SELECT hospital_source, claim_id, payor_id, exact_amount::DOUBLE AS claim_amount, allowed::DOUBLE AS allowed_amount,
       payor_allowed / payor_claimed AS payor_rate, payor_rate * exact_amount AS expected_amount,
       expected_amount - allowed AS shortfall
FROM (
    SELECT *, exact_paid + exact_deductible + exact_coinsurance + exact_copay AS allowed,
           sum(allowed) OVER (PARTITION BY payor_id) AS payor_allowed,
           sum(exact_amount) OVER (PARTITION BY payor_id) AS payor_claimed
    FROM claim_latest
    WHERE payor_id IS NOT NULL AND status = 'approved' AND exact_amount > 0
      AND exact_paid >= 0 AND exact_deductible >= 0 AND exact_coinsurance >= 0 AND exact_copay >= 0
)
WHERE 4 * allowed * payor_claimed < 3 * exact_amount * payor_allowed

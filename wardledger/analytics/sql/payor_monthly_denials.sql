WITH months AS (
    SELECT payor_id, date_trunc('month', claim_day)::DATE AS claim_month, count(*) AS decided_claims,
           count(*) FILTER (status = 'denied') AS denied_claims, denied_claims / decided_claims AS denial_rate,
           coalesce(sum(exact_amount) FILTER (status = 'denied'), 0)::DOUBLE AS denied_amount
    FROM claim_latest
    WHERE claim_day IS NOT NULL AND status IN ('approved', 'denied')
    GROUP BY payor_id, claim_month
)
SELECT m.*, before.denial_rate AS previous_rate
FROM months m
LEFT JOIN months before
  ON before.payor_id IS NOT DISTINCT FROM m.payor_id AND before.claim_month + INTERVAL 1 MONTH = m.claim_month

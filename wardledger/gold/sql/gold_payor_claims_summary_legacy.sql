SELECT payor_id, count(DISTINCT claim_id) AS total_claims,
       count(DISTINCT claim_id) FILTER (claim_status = 'Approved') AS approved_claims,
       count(DISTINCT claim_id) FILTER (claim_status = 'Denied') AS denied_claims,
       count(DISTINCT claim_id) FILTER (claim_status = 'Pending') AS pending_claims,
       sum(exact_paid)::DOUBLE AS total_payout,
       ((approved_claims * 20000 + total_claims) // nullif(2 * total_claims, 0)) / 100 AS claim_ratio
FROM claim_versions
GROUP BY payor_id

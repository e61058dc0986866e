SELECT payor_id, from_status, to_status, count(*) AS move_count,
       count(DISTINCT (hospital_source, claim_id)) AS claim_count,
       coalesce(sum(exact_amount), 0)::DOUBLE AS claimed_amount
FROM (
    SELECT *, CASE WHEN status IN ('approved', 'denied', 'pending') THEN status ELSE 'other' END AS to_status,
           lag(to_status, 1, 'new') OVER (PARTITION BY hospital_source, claim_id ORDER BY extract_date) AS from_status
    FROM claim_winners
)
WHERE from_status <> to_status
GROUP BY ALL

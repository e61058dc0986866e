SELECT payor_id, count(*) AS ever_denied, count(*) FILTER (status = 'approved') AS recovered,
       count(*) FILTER (status = 'denied') AS still_denied, ever_denied - recovered - still_denied AS still_open,
       coalesce(sum(exact_paid) FILTER (status = 'approved'), 0)::DOUBLE AS recovered_amount,
       coalesce(sum(exact_amount) FILTER (status = 'denied'), 0)::DOUBLE AS lost_amount,
       recovered / ever_denied AS recovery_rate
FROM claim_latest SEMI JOIN (SELECT * FROM claim_winners WHERE status = 'denied') USING (hospital_source, claim_id)
GROUP BY payor_id

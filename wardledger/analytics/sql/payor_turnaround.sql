SELECT payor_id, count(*) AS decided_claims, avg(days) AS mean_days,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days, avg((days <= 30)::INTEGER) AS share_within_30
FROM (
    SELECT DISTINCT ON (hospital_source, claim_id) payor_id, modified_day - claim_day AS days
    FROM claim_ranked
    WHERE claim_id IS NOT NULL AND hospital_source IS NOT NULL AND status IN ('approved', 'denied') AND days >= 0
    ORDER BY modified_day, standing
)
GROUP BY payor_id

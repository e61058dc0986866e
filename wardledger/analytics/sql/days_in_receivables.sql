SELECT hospital_source, month_end,
       (coalesce(sum(exact_amount) FILTER (service_day <= month_end), 0)
        - coalesce(sum(exact_paid) FILTER (service_day <= month_end AND paid_day <= month_end), 0))::DOUBLE
           AS receivables,
       coalesce(sum(exact_amount) FILTER (service_day BETWEEN month_end - 89 AND month_end), 0)::DOUBLE
           AS charges_90_days,
       CASE WHEN charges_90_days > 0 THEN 90 * receivables / charges_90_days END AS days_in_receivables
FROM (SELECT *, last_day(make_date(2025, unnest(range(1, 13)), 1)) AS month_end FROM transaction_latest)
WHERE service_day IS NOT NULL
GROUP BY hospital_source, month_end

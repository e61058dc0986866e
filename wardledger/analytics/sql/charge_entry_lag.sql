SELECT hospital_source, dept_id, count(*) AS charge_count, avg(days) AS mean_days,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days, count(*) FILTER (days > 7) AS late_charges
FROM (SELECT *, epoch_ms(insert_date)::DATE - service_day AS days FROM transaction_latest)
WHERE days >= 0
GROUP BY hospital_source, dept_id

SELECT hospital_source, date_trunc('month', service_day)::DATE AS service_month, months_after,
       sum(exact_amount)::DOUBLE AS billed,
       coalesce(sum(exact_paid) FILTER (date_diff('month', service_day, paid_day) <= months_after), 0)::DOUBLE
           AS collected,
       collected / billed AS collected_share
FROM (SELECT *, unnest(range(7))::INTEGER AS months_after FROM transaction_latest)
WHERE exact_amount > 0 AND service_day IS NOT NULL
GROUP BY hospital_source, service_month, months_after

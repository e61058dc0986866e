SELECT hospital_source, extract_date, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count, null_count / row_count AS null_share,
       lag(null_share) OVER (PARTITION BY hospital_source, column_name ORDER BY extract_date) AS previous_null_share
FROM (
    SELECT hospital_source, extract_date,
           [count(*), count(COLUMNS(* EXCLUDE (hospital_source, extract_date))),
            count(DISTINCT COLUMNS(* EXCLUDE (hospital_source, extract_date)))]
    FROM billing_transactions
    GROUP BY hospital_source, extract_date
)
UNPIVOT (counts FOR column_name IN (COLUMNS(* EXCLUDE (hospital_source, extract_date))))

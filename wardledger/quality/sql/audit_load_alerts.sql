WITH calendar AS (
    SELECT datasource, tablename,
           unnest(generate_series(min(loadtimestamp)::DATE, (SELECT max(loadtimestamp)::DATE FROM audit_logs),
                                  INTERVAL 1 DAY))::DATE AS load_day
    FROM audit_logs
    GROUP BY datasource, tablename
),
days AS (
    SELECT datasource, tablename, load_day, count(status) AS attempts,
           sum(coalesce(recordcount, 0)) FILTER (status = 'SUCCESS') AS loaded
    FROM calendar
    LEFT JOIN (SELECT DISTINCT *, loadtimestamp::DATE AS load_day FROM audit_logs)
        USING (datasource, tablename, load_day)
    GROUP BY ALL
)
SELECT datasource, tablename, load_day,
       CASE WHEN attempts = 0 THEN 'missing'
            WHEN loaded IS NULL THEN 'failed'
            WHEN 3 * loaded * count(loaded) OVER week < sum(loaded) OVER week THEN 'low'
            WHEN loaded * count(loaded) OVER week > 3 * sum(loaded) OVER week THEN 'high' END AS alert,
       loaded::BIGINT AS rows_loaded, avg(loaded) OVER week AS usual_rows
FROM days
WINDOW week AS (PARTITION BY datasource, tablename ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY alert IS NOT NULL

SELECT moment::DATE AS event_day, event_table, count(*) AS event_count,
       count(*) FILTER (event_type = 'SUCCESS') AS success_count, count(*) FILTER (event_type = 'ERROR') AS error_count,
       min(moment) AS first_event, max(moment) AS last_event,
       string_split(last(event_message ORDER BY moment, event_message) FILTER (event_type = 'ERROR'), chr(10))[1]
           AS last_error
FROM (SELECT DISTINCT *, TRY_CAST(event_time AS TIMESTAMP) AS moment FROM run_logs)
WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?') AND year(moment) > 0
GROUP BY ALL

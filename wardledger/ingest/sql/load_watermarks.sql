SELECT active.*, last_success,
       CASE WHEN loadtype = 'incremental' THEN coalesce(last_success, TIMESTAMP '1900-01-01') END AS high_water_mark,
       failures_since
FROM (SELECT DISTINCT datasource, tablename, lower(loadtype) AS loadtype FROM load_config WHERE is_active = '1') active,
LATERAL (
    SELECT max(loadtimestamp) AS last_success FROM audit_logs a
    WHERE a.datasource = active.datasource AND a.tablename = active.tablename AND status = 'SUCCESS'
),
LATERAL (
    SELECT count(DISTINCT a) AS failures_since FROM audit_logs a
    WHERE a.datasource = active.datasource AND a.tablename = active.tablename AND status <> 'SUCCESS'
      AND (last_success IS NULL OR loadtimestamp > last_success)
)

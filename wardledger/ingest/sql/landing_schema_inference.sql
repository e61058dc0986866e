WITH typed AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value ->> '$' AS BIGINT) IS NOT NULL THEN 'bigint'
                   WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
                   WHEN kind = 'OBJECT' THEN 'struct'
                   WHEN kind = 'VARCHAR' THEN 'string'
                   ELSE lower(nullif(kind, 'NULL')) END AS value_type
    FROM landed_fields
    WHERE bronze_table IN (SELECT bronze_table FROM declared_fields)
)
SELECT bronze_table, field_name, count(*) AS present_rows, count(*) - count(value_type) AS null_rows,
       CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
            WHEN list_sort(list_distinct(list(value_type))) = ['bigint', 'double'] THEN 'double'
            ELSE 'string' END AS inferred_type,
       declared_type
FROM typed LEFT JOIN declared_fields USING (bronze_table, field_name)
GROUP BY bronze_table, field_name, declared_type

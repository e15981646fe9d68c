-- The fields of declared columns, each read as a time or a number if its column is one.
-- uses: csv_values, declared_columns
WITH candidates AS (
    SELECT *,
           CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(value AS DOUBLE) END AS n
    FROM csv_values
    JOIN declared_columns USING (table_name, column_name)
)
SELECT * EXCLUDE (n),
       CASE WHEN column_type = 'TIMESTAMP'
                AND regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND NOT value ^@ '0000'
            THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END AS as_time,
       CASE WHEN column_type = 'DOUBLE' AND isfinite(n) THEN n
            WHEN column_type = 'INTEGER' AND n = floor(n) AND n >= -(2 ^ 31) AND n < 2 ^ 31 THEN n
            WHEN column_type = 'BIGINT' AND n = floor(n) AND n >= -(2 ^ 63) AND n < 2 ^ 63 THEN n
       END AS as_number,
       column_type <> 'VARCHAR' AND as_time IS NULL AND as_number IS NULL AS is_rejected
FROM candidates

-- uses: csv_values
SELECT table_name,
       column_name,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
            WHEN NOT bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'string'
            ELSE 'double' END AS inferred_type,
       n_rows,
       n_rows - count(value) AS n_missing
FROM (SELECT DISTINCT table_name, column_name FROM csv_headers)
JOIN (SELECT table_name, count(*) FILTER (record_no > 0) AS n_rows FROM csv_lines GROUP BY ALL)
    USING (table_name)
LEFT JOIN csv_values USING (table_name, column_name)
GROUP BY table_name, column_name, n_rows

-- uses: csv_typed_values
SELECT table_name,
       column_name,
       coalesce(n_records, 0) AS n_rows,
       coalesce(n_records, 0) - count(*) FILTER (NOT is_rejected) AS n_null,
       count(*) FILTER (is_rejected) AS n_rejected,
       sum(as_number) AS total,
       min(as_time) AS first_time,
       max(as_time) AS last_time
FROM declared_columns
LEFT JOIN (SELECT table_name, count(*) AS n_records FROM csv_lines WHERE record_no > 0 GROUP BY ALL)
    USING (table_name)
LEFT JOIN csv_typed_values USING (table_name, column_name)
GROUP BY table_name, column_name, n_records

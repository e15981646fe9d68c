-- uses: csv_typed_values
SELECT file_path, column_name, value AS bad_value, table_name, count(*) AS n_records
FROM csv_typed_values
WHERE is_rejected
GROUP BY ALL

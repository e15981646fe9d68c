-- uses: csv_lines
SELECT file_path, table_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
FROM csv_lines
WHERE record_no = 0

-- The archived records of the files that count as exports, each split into its unquoted fields.
SELECT file_path,
       record_no,
       parse_filename(file_path).replace('.csv', '').replace('_dataset', '').replace('shop_', '')
           AS table_name,
       [
           if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields
FROM csv_records
WHERE regexp_full_match(file_path, 'drop_[^/]*/[^/]*\.csv')

-- Every field of a data record that is not missing.
-- uses: csv_headers
SELECT file_path, record_no, table_name, column_name, fields[place] AS value
FROM csv_lines
JOIN csv_headers USING (file_path, table_name)
WHERE record_no > 0
  AND fields[place] NOT IN (
      '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA',
      '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
  )

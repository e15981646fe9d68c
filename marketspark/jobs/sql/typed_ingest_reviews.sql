-- uses: csv_typed_values
SELECT file_path,
       max(value) FILTER (column_name = 'review_id') AS review_id,
       max(value) FILTER (column_name = 'order_id') AS order_id,
       max(as_number) FILTER (column_name = 'review_score')::INTEGER AS review_score,
       max(value) FILTER (column_name = 'review_comment_message') AS review_comment_message,
       max(as_time) FILTER (column_name = 'review_answer_timestamp') AS review_answer_timestamp
FROM csv_lines
LEFT JOIN csv_typed_values USING (file_path, record_no, table_name)
WHERE table_name = 'order_reviews' AND record_no > 0
GROUP BY file_path, record_no

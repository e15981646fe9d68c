-- uses: csv_typed_values
WITH exported_items AS (
    SELECT max(value) FILTER (column_name = 'seller_id') AS seller_id,
           max(value) FILTER (column_name = 'order_id') AS order_id,
           max(as_number) FILTER (column_name = 'price') AS price
    FROM csv_typed_values
    WHERE table_name = 'order_items'
    GROUP BY file_path, record_no
)
SELECT seller_id,
       count(DISTINCT order_id) AS n_orders,
       count(order_id) AS quantity,
       coalesce(sum(price), 0) AS sales
FROM exported_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id

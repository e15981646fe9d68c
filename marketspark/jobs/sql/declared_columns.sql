-- The exported tables have the columns and types of the stored ones.
SELECT table_name, column_name, column_type
FROM (
    SELECT 'orders' AS table_name, * FROM (DESCRIBE market_orders)
    UNION ALL SELECT 'order_items', * FROM (DESCRIBE order_items)
    UNION ALL SELECT 'order_reviews', * FROM (DESCRIBE order_reviews)
    UNION ALL SELECT 'customers', * FROM (DESCRIBE customers)
    UNION ALL SELECT 'sellers', * FROM (DESCRIBE sellers)
    UNION ALL SELECT 'geolocation', * FROM (DESCRIBE geolocation)
    UNION ALL SELECT 'products', * FROM (DESCRIBE products)
    UNION ALL
    SELECT 'product_category_name_translation', * FROM (DESCRIBE product_category_name_translation)
)

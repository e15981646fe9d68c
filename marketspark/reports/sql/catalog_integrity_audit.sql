WITH checks (rule_name, passes) AS (
    SELECT 'item_without_order', order_id IN (SELECT order_id FROM market_orders) FROM order_items
    UNION ALL
    SELECT 'item_without_product', product_id IN (SELECT product_id FROM products) FROM order_items
    UNION ALL
    SELECT 'item_without_seller', seller_id IN (SELECT seller_id FROM sellers) FROM order_items
    UNION ALL
    SELECT 'review_without_order', order_id IN (SELECT order_id FROM market_orders)
    FROM order_reviews
    UNION ALL
    SELECT 'order_without_customer', customer_id IN (SELECT customer_id FROM customers)
    FROM market_orders
    UNION ALL
    SELECT 'order_without_item', order_id IN (SELECT order_id FROM order_items) FROM market_orders
    UNION ALL
    SELECT 'order_without_review', order_id IN (SELECT order_id FROM order_reviews)
    FROM market_orders
    UNION ALL
    SELECT 'product_without_translation',
           product_category_name
               IN (SELECT product_category_name FROM product_category_name_translation)
    FROM products
    UNION ALL
    SELECT 'customer_without_geolocation',
           customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM customers
    UNION ALL
    SELECT 'seller_without_geolocation',
           seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM sellers
    UNION ALL
    SELECT 'seller_id_repeated', count(*) OVER (PARTITION BY seller_id) = 1 FROM sellers
    UNION ALL
    SELECT 'review_id_repeated', count(*) OVER (PARTITION BY review_id) = 1 FROM order_reviews
    UNION ALL
    SELECT 'order_delivered_without_date',
           order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL
    FROM market_orders
    UNION ALL
    SELECT 'order_delivered_before_purchase',
           (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
    FROM market_orders
    UNION ALL
    SELECT 'review_score_out_of_range', (review_score BETWEEN 1 AND 5) IS NOT FALSE
    FROM order_reviews
),
rules AS (
    SELECT unnest([
        'item_without_order', 'item_without_product', 'item_without_seller', 'review_without_order',
        'order_without_customer', 'order_without_item', 'order_without_review',
        'product_without_translation', 'customer_without_geolocation', 'seller_without_geolocation',
        'seller_id_repeated', 'review_id_repeated', 'order_delivered_without_date',
        'order_delivered_before_purchase', 'review_score_out_of_range'
    ]) AS rule_name
)
SELECT rule_name,
       count(checks.rule_name) AS n_checked,
       count(checks.rule_name) FILTER (passes IS NOT TRUE) AS n_failed
FROM rules
LEFT JOIN checks USING (rule_name)
GROUP BY rule_name

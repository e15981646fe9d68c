-- uses: clean_items, order_wait_time
WITH lane_items AS (
    SELECT seller_state, customer_state, order_id, freight_value, wait_time,
           (order_delivered_customer_date > order_estimated_delivery_date)::INT AS late
    FROM clean_items
    JOIN order_wait_time USING (order_id)
    JOIN market_orders USING (order_id)
    JOIN customers USING (customer_id)
    JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) USING (seller_id)
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
),
lane_orders AS (SELECT DISTINCT * EXCLUDE (freight_value) FROM lane_items)
SELECT *
FROM (
    SELECT seller_state, customer_state,
           count(*) AS quantity, avg(freight_value) AS freight_per_item
    FROM lane_items
    GROUP BY ALL
)
JOIN (
    SELECT seller_state, customer_state,
           count(*) AS n_orders, avg(wait_time) AS wait_time, avg(late) AS late_share
    FROM lane_orders
    GROUP BY ALL
) USING (seller_state, customer_state)
LEFT JOIN (
    SELECT seller_state, customer_state, avg(review_score) AS review_score
    FROM lane_orders
    JOIN order_reviews USING (order_id)
    GROUP BY ALL
) USING (seller_state, customer_state)

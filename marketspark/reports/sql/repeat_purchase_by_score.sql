WITH first_orders AS (
    SELECT customer_id, order_id, order_purchase_timestamp AS started
    FROM market_orders
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id) = 1
),
observed AS (
    SELECT (SELECT min(review_score) FROM order_reviews r WHERE r.order_id = f.order_id)
               AS first_score,
           (SELECT min(date_diff('microsecond', started, order_purchase_timestamp)) / 86400e6
            FROM market_orders o
            WHERE o.customer_id = f.customer_id
              AND order_purchase_timestamp > started
              AND order_purchase_timestamp <= started + INTERVAL 180 DAYS) AS gap
    FROM first_orders f
    WHERE started + INTERVAL 180 DAYS <= (SELECT max(order_purchase_timestamp) FROM market_orders)
)
SELECT first_score,
       count(*) AS n_customers,
       count(gap) AS n_returned,
       n_returned / n_customers AS return_rate,
       avg(gap) AS days_to_return
FROM observed
GROUP BY first_score

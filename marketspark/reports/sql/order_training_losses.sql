WITH outcomes AS (
    SELECT order_id,
           date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           CASE
               WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
               WHEN order_purchase_timestamp IS NULL
                   OR order_delivered_customer_date IS NULL
                   OR order_estimated_delivery_date IS NULL THEN 'missing_time'
               WHEN NOT EXISTS (FROM order_items WHERE order_id = o.order_id) THEN 'no_items'
               WHEN NOT EXISTS (FROM order_reviews WHERE order_id = o.order_id) THEN 'no_review'
               WHEN NOT EXISTS (
                   FROM order_reviews WHERE order_id = o.order_id AND review_score IS NOT NULL
               ) THEN 'no_score'
               ELSE 'kept'
           END AS outcome
    FROM market_orders o
)
SELECT month_start,
       outcome,
       count(DISTINCT order_id) AS n_orders,
       count(r.review_score) AS n_reviews,
       avg(r.review_score) AS review_score
FROM outcomes
LEFT JOIN order_reviews r USING (order_id)
GROUP BY month_start, outcome

-- uses: clean_items, costed_reviews, order_wait_time
WITH bought AS (
    SELECT * FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
), dates AS (
    SELECT customer_id, count(*) AS n_orders,
           min(order_purchase_timestamp) AS date_first_order,
           max(order_purchase_timestamp) AS date_last_order,
           avg(wait_time) AS wait_time, avg(delay_vs_expected) AS delay_vs_expected
    FROM bought LEFT JOIN order_wait_time USING (order_id)
    GROUP BY ALL
), spending AS (
    SELECT customer_id, count(*) AS units, sum(price) AS amount
    FROM bought JOIN clean_items USING (order_id)
    GROUP BY ALL
), opinions AS (
    SELECT customer_id, avg(review_score) AS review_score, sum(cost) AS cost
    FROM bought JOIN costed_reviews USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, customer_state, n_orders, date_first_order, date_last_order,
       date_diff('microsecond', date_last_order, (SELECT max(order_purchase_timestamp) FROM bought))
           / 86400e6 AS recency_days,
       coalesce(units, 0) AS quantity, coalesce(amount, 0) AS sales,
       wait_time, delay_vs_expected, review_score, coalesce(cost, 0) AS cost_of_reviews,
       0.1 * sales - cost_of_reviews AS profits,
       (1 + 5 * (rank() OVER (ORDER BY round(sales, 4)) - 1) // count(*) OVER ())::INTEGER
           AS sales_quintile
FROM customers
JOIN dates USING (customer_id)
LEFT JOIN spending USING (customer_id)
LEFT JOIN opinions USING (customer_id)

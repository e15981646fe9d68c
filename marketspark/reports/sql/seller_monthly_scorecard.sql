-- uses: clean_items
WITH sold AS (
    SELECT seller_id, order_id, price,
           date_trunc('month', order_purchase_timestamp)::DATE AS month_start
    FROM clean_items
    JOIN market_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
months AS (
    SELECT seller_id, month_start,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0) AS sales
    FROM sold
    GROUP BY ALL
),
quarters AS (
    SELECT m.seller_id, m.month_start,
           count(review_score) AS n_reviews_3m, avg(review_score) AS review_score_3m
    FROM months m
    JOIN (SELECT DISTINCT seller_id, order_id, month_start FROM sold) s
        ON s.seller_id = m.seller_id
        AND s.month_start BETWEEN m.month_start - INTERVAL 2 MONTHS AND m.month_start
    LEFT JOIN order_reviews USING (order_id)
    GROUP BY ALL
)
SELECT m.*,
       coalesce(earlier.sales, 0) AS previous_sales,
       rank() OVER (PARTITION BY m.month_start ORDER BY round(m.sales, 4) DESC) AS sales_rank,
       n_reviews_3m,
       review_score_3m
FROM months m
JOIN quarters USING (seller_id, month_start)
LEFT JOIN months earlier
    ON earlier.seller_id = m.seller_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH

-- uses: order_sellers
WITH seller_reviews AS (
    SELECT seller_id, review_score AS score, review_answer_timestamp AS answered
    FROM order_sellers
    JOIN order_reviews USING (order_id)
),
purchases AS (
    SELECT order_id, seller_id, order_purchase_timestamp AS bought
    FROM order_sellers
    JOIN market_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT p.order_id,
       p.seller_id,
       count(score) AS n_reviews,
       avg(score) AS review_score,
       count(score) FILTER (answered >= bought - INTERVAL 90 DAYS) AS n_reviews_90d,
       avg(score) FILTER (answered >= bought - INTERVAL 90 DAYS) AS review_score_90d
FROM purchases p
LEFT JOIN seller_reviews r ON r.seller_id = p.seller_id AND answered < bought
GROUP BY p.order_id, p.seller_id

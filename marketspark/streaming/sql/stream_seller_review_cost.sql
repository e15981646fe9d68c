-- uses: seller_review_cost
SELECT *
FROM (
    SELECT seller_id, count(review_score) AS n_reviews
    FROM order_sellers
    JOIN order_reviews USING (order_id)
    GROUP BY seller_id
)
JOIN seller_review_cost USING (seller_id)

-- uses: order_products, costed_reviews
SELECT product_id,
       count(*) FILTER (r.review_score = 1) / count(*) AS share_of_one_stars,
       count(*) FILTER (r.review_score = 5) / count(*) AS share_of_five_stars,
       avg(r.review_score) AS review_score,
       sum(cost) AS cost_of_reviews
FROM order_products
JOIN costed_reviews r USING (order_id)
GROUP BY product_id

-- uses: order_sellers, costed_reviews
SELECT seller_id,
       avg(r.review_score) AS review_score,
       count(*) FILTER (r.review_score = 1) / count(*) AS share_of_one_stars,
       count(*) FILTER (r.review_score = 5) / count(*) AS share_of_five_stars,
       sum(cost) AS cost_of_reviews
FROM order_sellers
JOIN costed_reviews r USING (order_id)
WHERE r.review_score IS NOT NULL
GROUP BY seller_id

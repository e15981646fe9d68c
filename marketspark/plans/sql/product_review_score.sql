-- uses: product_review_cost
SELECT * EXCLUDE (cost_of_reviews) FROM product_review_cost

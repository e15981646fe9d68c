-- uses: seller_review_cost
SELECT * EXCLUDE (cost_of_reviews) FROM seller_review_cost

-- uses: product_economics
SELECT * EXCLUDE (cost_of_reviews, revenues, profits) FROM product_economics

-- uses: product_features, product_wait_time, product_price, product_review_cost
-- uses: product_quantity, product_sales
SELECT *, 0.1 * sales AS revenues, 0.1 * sales - cost_of_reviews AS profits
FROM product_features
JOIN product_wait_time USING (product_id)
JOIN product_price USING (product_id)
JOIN product_review_cost USING (product_id)
JOIN product_quantity USING (product_id)
JOIN product_sales USING (product_id)

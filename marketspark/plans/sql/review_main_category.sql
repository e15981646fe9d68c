-- uses: review_training
SELECT review_id, order_id, product_category_name FROM review_training

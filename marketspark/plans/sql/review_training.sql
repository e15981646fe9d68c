WITH main_categories AS (
    SELECT order_id, product_category_name
    FROM order_items
    JOIN products USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY order_id, product_category_name
    QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1
)
SELECT review_id,
       order_id,
       coalesce(length(review_comment_message), 0)::INTEGER AS length_review,
       review_score,
       product_category_name
FROM order_reviews
LEFT JOIN main_categories USING (order_id)

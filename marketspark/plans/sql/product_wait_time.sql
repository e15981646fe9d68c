-- uses: order_products, order_wait_time
SELECT product_id, avg(wait_time) AS wait_time
FROM order_products
JOIN order_wait_time USING (order_id)
GROUP BY product_id

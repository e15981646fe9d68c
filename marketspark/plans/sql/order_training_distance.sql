-- uses: order_training, order_distance
SELECT *
FROM order_training
JOIN order_distance USING (order_id)
WHERE distance_seller_customer IS NOT NULL

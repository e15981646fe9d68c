-- uses: item_distances
SELECT order_id, avg(distance_km) AS distance_seller_customer
FROM item_distances
WHERE order_id IS NOT NULL
GROUP BY order_id

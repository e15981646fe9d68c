SELECT order_id, count(DISTINCT seller_id) AS number_of_sellers
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id

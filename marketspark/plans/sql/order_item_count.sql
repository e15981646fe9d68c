SELECT order_id, count(*) AS number_of_items
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id

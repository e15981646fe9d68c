SELECT product_id, count(DISTINCT order_id) AS n_orders, count(order_id) AS quantity
FROM order_items
WHERE product_id IS NOT NULL
GROUP BY product_id

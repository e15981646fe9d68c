SELECT DISTINCT order_id, product_id
FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL

SELECT DISTINCT order_id, seller_id
FROM order_items
WHERE order_id IS NOT NULL AND seller_id IS NOT NULL

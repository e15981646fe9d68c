SELECT seller_id,
       count(DISTINCT order_id) AS n_orders,
       count(order_id) AS quantity,
       quantity / nullif(n_orders, 0) AS quantity_per_order
FROM order_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id

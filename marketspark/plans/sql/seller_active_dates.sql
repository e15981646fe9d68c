SELECT seller_id,
       min(order_approved_at) AS date_first_sale,
       max(order_approved_at) AS date_last_sale,
       round_even(date_diff('microsecond', date_first_sale, date_last_sale) / (30 * 86400e6), 0)
           AS months_on_platform
FROM order_items
JOIN market_orders USING (order_id)
WHERE order_approved_at IS NOT NULL AND seller_id IS NOT NULL
GROUP BY seller_id

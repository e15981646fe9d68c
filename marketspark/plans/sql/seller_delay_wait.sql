SELECT seller_id,
       greatest(
           avg(date_diff('microsecond', shipping_limit_date, order_delivered_carrier_date)), 0
       ) / 86400e6 AS delay_to_carrier,
       avg(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date))
           / 86400e6 AS wait_time
FROM order_items
JOIN market_orders USING (order_id)
WHERE order_status = 'delivered' AND seller_id IS NOT NULL
GROUP BY seller_id

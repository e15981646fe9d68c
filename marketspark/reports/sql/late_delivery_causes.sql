-- uses: costed_reviews
SELECT seller_id,
       CASE WHEN deadline IS NULL OR order_delivered_carrier_date IS NULL THEN 'unknown'
            WHEN order_delivered_carrier_date > deadline THEN 'seller'
            ELSE 'carrier' END AS cause,
       count(*) AS n_orders,
       avg(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date))
           / 86400e6 AS mean_delay,
       coalesce(sum(cost), 0) AS cost_of_reviews
FROM (
    SELECT order_id, seller_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL
)
JOIN market_orders USING (order_id)
LEFT JOIN (SELECT order_id, sum(cost) AS cost FROM costed_reviews GROUP BY ALL) USING (order_id)
WHERE seller_id IS NOT NULL
  AND order_status = 'delivered'
  AND order_delivered_customer_date > order_estimated_delivery_date
GROUP BY seller_id, cause

-- uses: order_feed_upsert, seller_features, seller_volume, seller_review_cost
WITH timing AS (
    SELECT seller_id,
           greatest(
               avg(date_diff('microsecond', shipping_limit_date, order_delivered_carrier_date))
                   FILTER (order_status = 'delivered'),
               0
           ) / 86400e6 AS delay_to_carrier,
           avg(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date))
               FILTER (order_status = 'delivered') / 86400e6 AS wait_time,
           min(order_approved_at) AS date_first_sale,
           max(order_approved_at) AS date_last_sale,
           round_even(date_diff('microsecond', date_first_sale, date_last_sale) / (30 * 86400e6), 0)
               AS months_on_platform,
           bool_or(outcome <> 'kept') AS refreshed
    FROM order_items
    JOIN order_feed_upsert USING (order_id)
    GROUP BY seller_id
    HAVING bool_or(order_status = 'delivered') AND date_first_sale IS NOT NULL
)
SELECT seller_id, seller_city, seller_state,
       delay_to_carrier, wait_time, date_first_sale, date_last_sale, months_on_platform,
       share_of_one_stars, share_of_five_stars, review_score,
       coalesce(c.cost_of_reviews, 0) AS cost_of_reviews,
       n_orders, quantity, quantity_per_order, sales,
       0.1 * sales + 80 * greatest(1, months_on_platform) AS revenues,
       revenues - coalesce(c.cost_of_reviews, 0) AS profits,
       refreshed
FROM seller_features
JOIN timing USING (seller_id)
JOIN seller_volume USING (seller_id)
LEFT JOIN seller_review_cost c USING (seller_id)

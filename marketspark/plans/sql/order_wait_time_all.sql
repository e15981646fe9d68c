SELECT order_id,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6
           AS wait_time,
       date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400e6
           AS expected_wait_time,
       CASE WHEN wait_time > expected_wait_time THEN wait_time - expected_wait_time
            WHEN wait_time <= expected_wait_time THEN 0 END AS delay_vs_expected,
       order_status
FROM market_orders

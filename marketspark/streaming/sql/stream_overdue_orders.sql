-- uses: latest_changes
SELECT order_id,
       order_status,
       order_estimated_delivery_date,
       date_diff(
           'microsecond', order_estimated_delivery_date, (SELECT max(changed_at) FROM order_feed)
       ) / 86400e6 AS days_overdue
FROM latest_changes
WHERE order_estimated_delivery_date < (SELECT max(changed_at) FROM order_feed)
  AND order_delivered_customer_date IS NULL
  AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')

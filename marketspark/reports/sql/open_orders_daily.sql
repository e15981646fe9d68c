WITH calendar AS (
    SELECT unnest(generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY
    ))::DATE AS report_date
    FROM market_orders
),
tracked AS (
    SELECT *
    FROM market_orders
    LEFT JOIN customers USING (customer_id)
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
)
SELECT report_date,
       customer_state,
       count(*) AS n_open,
       count(*) FILTER (order_estimated_delivery_date::DATE <= report_date) AS n_overdue
FROM calendar
JOIN tracked
    ON order_purchase_timestamp::DATE <= report_date
    AND coalesce(order_delivered_customer_date::DATE, 'infinity') > report_date
GROUP BY report_date, customer_state

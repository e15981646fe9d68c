WITH clock AS (
    SELECT max(greatest(order_purchase_timestamp, order_delivered_customer_date)) AS moment
    FROM market_orders
), durations AS (
    SELECT customer_state, order_delivered_customer_date AS arrived,
           ceil(date_diff('microsecond', order_purchase_timestamp, coalesce(arrived, moment))
                / 86400e6)::INTEGER AS wait_days
    FROM clock, market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
      AND (order_status = 'delivered' AND arrived IS NULL) IS NOT TRUE
      AND (arrived < order_purchase_timestamp) IS NOT TRUE
), steps AS (
    SELECT customer_state, wait_days,
           (sum(count(*)) OVER (PARTITION BY customer_state ORDER BY wait_days DESC))::BIGINT
               AS n_at_risk,
           count(arrived) AS n_delivered, count(*) - count(arrived) AS n_waiting
    FROM durations
    GROUP BY customer_state, wait_days
)
SELECT *,
       1 - product(1 - n_delivered / n_at_risk)
           OVER (PARTITION BY customer_state ORDER BY wait_days) AS delivered_share
FROM steps

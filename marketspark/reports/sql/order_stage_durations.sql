WITH durations AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           unnest(['payment', 'handling', 'transit']) AS stage,
           unnest([
               date_diff('microsecond', order_purchase_timestamp, order_approved_at),
               date_diff('microsecond', order_approved_at, order_delivered_carrier_date),
               date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)
           ]) / 86400e6 AS duration
    FROM market_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT month_start,
       stage,
       count(*) FILTER (duration >= 0) AS n_valid,
       count(*) FILTER (duration IS NULL) AS n_missing,
       count(*) FILTER (duration < 0) AS n_negative,
       avg(duration) FILTER (duration >= 0) AS mean_days,
       quantile_cont(duration, 0.5) FILTER (duration >= 0) AS p50_days,
       quantile_cont(duration, 0.9) FILTER (duration >= 0) AS p90_days
FROM durations
GROUP BY month_start, stage

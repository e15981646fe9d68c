SELECT date_trunc('hour', changed_at) AS hour_start,
       order_status,
       count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM order_feed
GROUP BY hour_start, order_status

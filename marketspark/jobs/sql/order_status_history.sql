WITH changes AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS change_no,
           change_no - row_number()
               OVER (PARTITION BY order_id, order_status ORDER BY changed_at, change_id) AS run
    FROM (SELECT DISTINCT order_id, changed_at, change_id, order_status FROM order_feed)
    WHERE order_id IS NOT NULL
)
SELECT order_id,
       (row_number() OVER periods)::INTEGER AS period_no,
       order_status,
       min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER periods AS valid_to,
       count(*) AS n_changes,
       date_diff('microsecond', valid_from, valid_to) / 86400e6 AS days_in_status
FROM changes
GROUP BY order_id, order_status, run
WINDOW periods AS (PARTITION BY order_id ORDER BY min(change_no))

-- The latest change of each order, with typed times.
SELECT order_id,
       customer_id,
       order_status,
       try_strptime(
           regexp_extract(
               COLUMNS('^order_.*_(?:timestamp|at|date)$'),
               '^([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d \d\d:\d\d:\d\d$'
           ),
           '%Y-%m-%d %H:%M:%S'
       ) AS "\0",
       change_id AS last_change_id
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1

-- uses: clean_items
WITH sold AS (
    SELECT seller_id,
           price,
           date_trunc('month', order_approved_at)::DATE AS sold_in,
           date_trunc('month', min(order_approved_at) OVER (PARTITION BY seller_id))::DATE
               AS cohort_month,
           date_diff('month', cohort_month, sold_in)::INT AS months_since
    FROM clean_items
    JOIN market_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND order_approved_at IS NOT NULL
),
calendar AS (
    SELECT cohort_month,
           unnest(range(1 + date_diff('month', cohort_month, (SELECT max(sold_in) FROM sold))))::INT
               AS months_since,
           cohort_size
    FROM (SELECT cohort_month, count(DISTINCT seller_id) AS cohort_size FROM sold GROUP BY ALL)
)
SELECT cohort_month,
       months_since,
       cohort_size,
       count(DISTINCT seller_id) AS active_sellers,
       active_sellers / cohort_size AS retention,
       coalesce(sum(price), 0) AS sales
FROM calendar
LEFT JOIN sold USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size

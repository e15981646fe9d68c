-- uses: categorised_items
SELECT CASE grouping(month_start, category, customer_state)
           WHEN 0 THEN 'month+category+state'
           WHEN 1 THEN 'month+category'
           WHEN 2 THEN 'month+state'
           WHEN 3 THEN 'month'
           WHEN 4 THEN 'category+state'
           WHEN 5 THEN 'category'
           WHEN 6 THEN 'state'
           ELSE 'total'
       END AS grouped_by,
       month_start,
       category,
       customer_state,
       count(DISTINCT order_id) AS n_orders,
       count(*) AS quantity,
       coalesce(sum(price), 0) AS sales,
       coalesce(sum(freight_value), 0) AS freight_value
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month_start
    FROM categorised_items
    JOIN market_orders USING (order_id)
    LEFT JOIN customers USING (customer_id)
)
GROUP BY CUBE (month_start, category, customer_state)
HAVING count(*) > 0

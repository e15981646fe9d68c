-- uses: categorised_items
SELECT window_start,
       category,
       count(DISTINCT order_id) AS n_orders,
       count(*) AS quantity,
       coalesce(sum(price), 0) AS sales
FROM (
    SELECT *, order_purchase_timestamp::DATE - unnest(range(7))::INTEGER AS window_start
    FROM categorised_items
    JOIN market_orders USING (order_id)
    WHERE category IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
GROUP BY window_start, category

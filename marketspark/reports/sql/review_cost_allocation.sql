-- uses: costed_reviews
WITH shipments AS (
    SELECT order_id,
           seller_id,
           count(*) / sum(count(*)) OVER (PARTITION BY order_id) AS share,
           count(*) OVER (PARTITION BY order_id) AS n_sellers
    FROM order_items
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY order_id, seller_id
)
SELECT seller_id,
       coalesce(sum(cost), 0) AS charged_cost,
       coalesce(sum(cost * share), 0) AS allocated_cost,
       count(DISTINCT order_id) FILTER (cost > 0 AND n_sellers > 1) AS n_shared_orders
FROM shipments
LEFT JOIN costed_reviews USING (order_id)
GROUP BY seller_id

-- uses: seller_economics, product_economics
WITH remaining_items AS (
    SELECT *
    FROM clean_items
    ANTI JOIN (SELECT * FROM product_economics WHERE round(profits, 4) < 0) USING (product_id)
),
remaining_sellers AS (
    SELECT seller_id,
           coalesce(sum(price), 0) AS sales,
           date_diff('microsecond', min(order_approved_at), max(order_approved_at)) AS tenure
    FROM remaining_items
    LEFT JOIN market_orders USING (order_id)
    GROUP BY seller_id
    HAVING bool_or(order_status = 'delivered') AND tenure IS NOT NULL
),
remaining_costs AS (
    SELECT seller_id, sum(cost) AS cost
    FROM (SELECT DISTINCT order_id, seller_id FROM remaining_items)
    JOIN costed_reviews USING (order_id)
    SEMI JOIN remaining_sellers USING (seller_id)
    GROUP BY seller_id
)
SELECT seller_id,
       r.sales IS NOT NULL AS stays,
       e.sales AS sales_before,
       e.cost_of_reviews AS cost_before,
       e.profits AS profits_before,
       coalesce(r.sales, 0) AS sales_after,
       coalesce(c.cost, 0) AS cost_after,
       coalesce(
           0.1 * r.sales + 80 * greatest(1, round_even(tenure / (30 * 86400e6), 0)) - cost_after, 0
       ) AS profits_after
FROM (SELECT DISTINCT ON (seller_id) * FROM seller_economics) e
LEFT JOIN remaining_sellers r USING (seller_id)
LEFT JOIN remaining_costs c USING (seller_id)

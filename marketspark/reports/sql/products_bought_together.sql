-- uses: order_products
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM order_products)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS n_orders,
       a.orders AS n_orders_a,
       b.orders AS n_orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2

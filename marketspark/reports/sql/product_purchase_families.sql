-- Each product without a smaller neighbour spreads its id; the least id to arrive names the family.
-- uses: products_bought_together
WITH RECURSIVE links AS (
    SELECT product_a AS product_id, product_b AS neighbour FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id
    FROM order_products
    WHERE product_id NOT IN (SELECT product_b FROM products_bought_together)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id

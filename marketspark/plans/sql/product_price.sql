-- uses: clean_items
SELECT product_id, avg(price) AS price
FROM clean_items
WHERE product_id IS NOT NULL
GROUP BY product_id

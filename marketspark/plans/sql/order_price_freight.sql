-- uses: clean_items
SELECT order_id, coalesce(sum(price), 0) AS price, coalesce(sum(freight_value), 0) AS freight_value
FROM clean_items
WHERE order_id IS NOT NULL
GROUP BY order_id

-- uses: clean_items
SELECT product_id, coalesce(sum(price), 0) AS sales
FROM clean_items
WHERE product_id IS NOT NULL
GROUP BY product_id

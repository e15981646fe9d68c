-- uses: clean_items
SELECT seller_id, coalesce(sum(price), 0) AS sales
FROM clean_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id

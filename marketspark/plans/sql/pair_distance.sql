-- uses: item_distances
SELECT DISTINCT * EXCLUDE (order_id, haversine)
FROM item_distances
WHERE seller_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix IS NOT NULL

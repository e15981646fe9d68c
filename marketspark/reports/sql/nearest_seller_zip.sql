-- uses: seller_site_distances
SELECT customer_zip_code_prefix, n_customers, seller_zip_code_prefix, distance_km, n_sellers
FROM customer_areas
JOIN seller_site_distances USING (customer_zip_code_prefix)
JOIN (
    SELECT seller_zip_code_prefix, count(DISTINCT seller_id) AS n_sellers FROM sellers GROUP BY ALL
) USING (seller_zip_code_prefix)
QUALIFY row_number() OVER (
    PARTITION BY customer_zip_code_prefix ORDER BY round(distance_km, 6), seller_zip_code_prefix
) = 1

-- uses: seller_site_distances
SELECT customer_zip_code_prefix,
       n_customers,
       count(DISTINCT seller_zip_code_prefix) AS n_seller_zips,
       count(DISTINCT seller_id) AS n_sellers
FROM customer_areas
LEFT JOIN (SELECT * FROM seller_site_distances WHERE distance_km <= 25)
    USING (customer_zip_code_prefix)
LEFT JOIN sellers USING (seller_zip_code_prefix)
GROUP BY customer_zip_code_prefix, n_customers

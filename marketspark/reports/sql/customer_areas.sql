-- The located zip prefixes in which customers live.
-- uses: zip_centroids
SELECT customer_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
       count(*) AS n_customers
FROM customers
JOIN zip_centroids ON geolocation_zip_code_prefix = customer_zip_code_prefix
WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
GROUP BY ALL

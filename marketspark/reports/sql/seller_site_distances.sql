-- The distance from every customer area to every located seller prefix, by brute force.
-- uses: customer_areas
SELECT customer_zip_code_prefix,
       geolocation_zip_code_prefix AS seller_zip_code_prefix,
       2 * 6371 * asin(sqrt(least(1, abs(
           pow(sin(radians(geolocation_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(geolocation_lat))
           * pow(sin(radians(geolocation_lng - lng) / 2), 2)
       )))) AS distance_km
FROM customer_areas
JOIN zip_centroids ON isfinite(geolocation_lat) AND isfinite(geolocation_lng)
WHERE geolocation_zip_code_prefix IN (SELECT seller_zip_code_prefix FROM sellers)

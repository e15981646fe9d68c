-- Every item row, once per listing of its seller, with both ends of its journey.
-- uses: zip_centroids
SELECT i.order_id,
       s.seller_zip_code_prefix,
       c.customer_zip_code_prefix,
       origin.geolocation_lng AS seller_lng,
       origin.geolocation_lat AS seller_lat,
       destination.geolocation_lng AS customer_lng,
       destination.geolocation_lat AS customer_lat,
       abs(pow(sin(radians(customer_lat - seller_lat) / 2), 2)
           + cos(radians(seller_lat)) * cos(radians(customer_lat))
           * pow(sin(radians(customer_lng - seller_lng) / 2), 2)) AS haversine,
       2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS distance_km
FROM order_items i
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN market_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN zip_centroids origin ON origin.geolocation_zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN zip_centroids destination
    ON destination.geolocation_zip_code_prefix = c.customer_zip_code_prefix

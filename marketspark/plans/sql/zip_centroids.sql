SELECT geolocation_zip_code_prefix,
       avg(if(isnan(geolocation_lat), NULL, geolocation_lat)) AS geolocation_lat,
       avg(if(isnan(geolocation_lng), NULL, geolocation_lng)) AS geolocation_lng,
       count(*) AS n_points
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix

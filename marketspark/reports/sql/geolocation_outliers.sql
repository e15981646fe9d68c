WITH points AS (
    SELECT *,
           median(geolocation_lat) OVER prefix AS lat,
           median(geolocation_lng) OVER prefix AS lng
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
      AND isfinite(geolocation_lat)
      AND isfinite(geolocation_lng)
    WINDOW prefix AS (PARTITION BY geolocation_zip_code_prefix)
)
SELECT geolocation_zip_code_prefix,
       geolocation_lat,
       geolocation_lng,
       count(*) AS n_rows,
       max(2 * 6371 * asin(sqrt(least(1, abs(
           pow(sin(radians(geolocation_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(geolocation_lat))
           * pow(sin(radians(geolocation_lng - lng) / 2), 2)
       ))))) AS distance_km
FROM points
GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
HAVING distance_km > 50

-- The review rows with their cost under the standard tariff.
SELECT *,
       CASE review_score WHEN 1 THEN 100 WHEN 2 THEN 50 WHEN 3 THEN 40 ELSE 0 END::DOUBLE AS cost
FROM order_reviews

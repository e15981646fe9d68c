SELECT order_id,
       CASE review_score WHEN 5 THEN 1 ELSE 0 END AS dim_is_five_star,
       CASE review_score WHEN 1 THEN 1 ELSE 0 END AS dim_is_one_star,
       review_score
FROM order_reviews

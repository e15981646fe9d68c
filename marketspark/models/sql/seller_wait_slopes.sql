-- uses: order_training, order_sellers
SELECT seller_id,
       count(*) AS n_reviews,
       regr_slope(review_score, wait_time) AS slope,
       regr_intercept(review_score, wait_time) AS intercept,
       sqrt(
           greatest(0, var_pop(review_score) / var_pop(wait_time) - slope * slope) / (count(*) - 2)
       ) AS slope_std_error,
       if(min(review_score) < max(review_score), corr(review_score, wait_time) ^ 2, NULL)
           AS r_squared
FROM order_training
JOIN order_sellers USING (order_id)
GROUP BY seller_id
HAVING count(*) >= 10 AND count(DISTINCT wait_time) >= 2

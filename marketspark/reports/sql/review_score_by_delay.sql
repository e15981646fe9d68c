-- uses: order_training
SELECT least(30, greatest(0, ceil(
           date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)
           / 86400e6
       )))::INT AS days_late,
       count(*) AS n_reviews,
       count(DISTINCT order_id) AS n_orders,
       avg(t.review_score) AS review_score,
       avg(dim_is_one_star) AS share_of_one_stars,
       avg(dim_is_five_star) AS share_of_five_stars,
       avg(CASE t.review_score WHEN 1 THEN 100 WHEN 2 THEN 50 WHEN 3 THEN 40 ELSE 0 END)
           AS cost_per_review
FROM order_training t
JOIN market_orders USING (order_id)
GROUP BY days_late

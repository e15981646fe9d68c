-- uses: seller_training, seller_review_cost
SELECT seller_id, seller_city, seller_state,
       delay_to_carrier, wait_time, date_first_sale, date_last_sale, months_on_platform,
       t.share_of_one_stars, t.share_of_five_stars, t.review_score,
       coalesce(c.cost_of_reviews, 0) AS cost_of_reviews,
       n_orders, quantity, quantity_per_order, sales,
       0.1 * sales + 80 * greatest(1, months_on_platform) AS revenues,
       revenues - coalesce(c.cost_of_reviews, 0) AS profits
FROM seller_training t
LEFT JOIN seller_review_cost c USING (seller_id)

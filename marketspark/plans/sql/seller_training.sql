-- uses: seller_features, seller_delay_wait, seller_active_dates, seller_volume, seller_review_score
SELECT *
FROM seller_features
JOIN seller_delay_wait USING (seller_id)
JOIN seller_active_dates USING (seller_id)
JOIN seller_volume USING (seller_id)
LEFT JOIN seller_review_score USING (seller_id)

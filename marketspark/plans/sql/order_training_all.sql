-- uses: order_wait_time_all, order_review_score, order_item_totals
SELECT *
FROM (
    SELECT *
    FROM order_wait_time_all
    LEFT JOIN order_review_score USING (order_id)
    LEFT JOIN order_item_totals USING (order_id)
)
WHERE COLUMNS(*) IS NOT NULL

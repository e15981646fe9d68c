-- uses: order_sellers
WITH moments AS (
    SELECT seller_id,
           review_answer_timestamp AS answered,
           count(DISTINCT review_id) AS n_events,
           answered - INTERVAL 7 DAYS
               > lag(answered) OVER (PARTITION BY seller_id ORDER BY answered) AS is_after_gap
    FROM order_reviews
    JOIN order_sellers USING (order_id)
    WHERE review_score = 1 AND review_answer_timestamp IS NOT NULL
    GROUP BY seller_id, answered
),
numbered AS (
    SELECT *,
           count(*) FILTER (is_after_gap) OVER (PARTITION BY seller_id ORDER BY answered) AS burst
    FROM moments
)
SELECT seller_id,
       min(answered) AS first_review_at,
       max(answered) AS last_review_at,
       sum(n_events)::BIGINT AS n_reviews
FROM numbered
GROUP BY seller_id, burst
HAVING sum(n_events) >= 2

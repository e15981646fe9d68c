-- uses: order_training
WITH bandwidths AS (
    SELECT review_score,
           stddev_samp(wait_time) * pow(count(*), -0.2) AS h,
           min(wait_time) - 3 * h AS low,
           max(wait_time) + 3 * h AS high
    FROM order_training
    GROUP BY review_score
    HAVING count(DISTINCT wait_time) > 1
),
grid AS (
    SELECT *, low + (high - low) * grid_index / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM bandwidths)
)
SELECT review_score, grid_index, x,
       avg(exp(-pow((x - wait_time) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid
JOIN order_training USING (review_score)
GROUP BY review_score, grid_index, x

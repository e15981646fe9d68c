-- uses: order_training
WITH observed AS (
    SELECT if(bought < '2023-09-01', NULL, date_trunc('month', bought)::DATE) AS month_start,
           variable, round(value, 7) AS value
    FROM (SELECT order_purchase_timestamp AS bought, wait_time, expected_wait_time,
                 delay_vs_expected, review_score, number_of_items, number_of_sellers,
                 price, freight_value
          FROM order_training JOIN market_orders USING (order_id))
         UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (bought))))
), compared AS (
    SELECT months.month_start, variable, value,
           count(observed.month_start) AS n_own, count(*) - count(observed.month_start) AS n_before
    FROM (SELECT DISTINCT month_start FROM observed WHERE month_start IS NOT NULL) months
    JOIN observed ON coalesce(observed.month_start = months.month_start, true)
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(n_own) OVER so_far / sum(n_own) OVER whole
                  - sum(n_before) OVER so_far / nullif(sum(n_before) OVER whole, 0)) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY month_start, variable), so_far AS (whole ORDER BY value)
)
SELECT month_start, variable, sum(n_own)::BIGINT AS n_values, sum(n_before)::BIGINT AS n_baseline,
       max(gap) AS ks_distance,
       ks_distance > 1.358 * sqrt(1 / n_values + 1 / nullif(n_baseline, 0)) AS drifted
FROM gaps
GROUP BY month_start, variable

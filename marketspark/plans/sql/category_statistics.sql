-- Every named aggregate of every numeric product column, per category.
-- uses: category_measures
WITH statistics AS (
    SELECT category,
           measure,
           sum(quantity)::BIGINT AS quantity,
           avg(value) AS "mean",
           median(value) AS "median",
           coalesce(sum(value), 0) AS "sum",
           min(value) AS "min",
           max(value) AS "max",
           stddev_samp(value) AS "std",
           var_samp(value) AS "var",
           count(value)::DOUBLE AS "count",
           count(DISTINCT round(value, 6))::DOUBLE AS "nunique",
           list_avg(max(value, 10)) AS "leaders"
    FROM category_measures
    GROUP BY category, measure
)
SELECT category,
       agg,
       max(value) FILTER (measure = 'product_name_length') AS product_name_length,
       max(value) FILTER (measure = 'product_description_length') AS product_description_length,
       max(value) FILTER (measure = 'product_photos_qty') AS product_photos_qty,
       max(value) FILTER (measure = 'product_weight_g') AS product_weight_g,
       max(value) FILTER (measure = 'product_length_cm') AS product_length_cm,
       max(value) FILTER (measure = 'product_height_cm') AS product_height_cm,
       max(value) FILTER (measure = 'product_width_cm') AS product_width_cm,
       max(value) FILTER (measure = 'wait_time') AS wait_time,
       max(value) FILTER (measure = 'price') AS price,
       max(value) FILTER (measure = 'share_of_one_stars') AS share_of_one_stars,
       max(value) FILTER (measure = 'share_of_five_stars') AS share_of_five_stars,
       max(value) FILTER (measure = 'review_score') AS review_score,
       max(value) FILTER (measure = 'cost_of_reviews') AS cost_of_reviews,
       max(value) FILTER (measure = 'n_orders') AS n_orders,
       max(quantity) AS quantity,
       max(value) FILTER (measure = 'sales') AS sales,
       max(value) FILTER (measure = 'revenues') AS revenues,
       max(value) FILTER (measure = 'profits') AS profits
FROM statistics UNPIVOT INCLUDE NULLS (
    value FOR agg
    IN ("mean", "median", "sum", "min", "max", "std", "var", "count", "nunique", "leaders")
)
GROUP BY category, agg

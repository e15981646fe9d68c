-- uses: order_variables, order_values
SELECT "variable",
       count(value) AS n_values,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM order_variables
LEFT JOIN order_values USING ("variable")
GROUP BY "variable"

-- uses: order_variables, order_values
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY "variable" ORDER BY round(value, 6))
               + (count(*) OVER (PARTITION BY "variable", round(value, 6)) - 1) / 2 AS mean_rank
    FROM order_values
),
coefficients AS (
    SELECT a."variable" AS variable_a,
           b."variable" AS variable_b,
           corr(a.value, b.value) AS pearson,
           corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked a
    JOIN ranked b USING (row_no)
    GROUP BY variable_a, variable_b
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT *
FROM (
    SELECT a."variable" AS variable_a, b."variable" AS variable_b
    FROM order_variables a
    JOIN order_variables b ON a."variable" < b."variable"
)
LEFT JOIN coefficients USING (variable_a, variable_b)

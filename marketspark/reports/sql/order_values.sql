-- The numeric order features, one row per table row and variable.
-- uses: order_training_distance
SELECT row_no, "variable", value
FROM (
    SELECT row_number() OVER (ORDER BY order_id, review_score) AS row_no,
           COLUMNS(* EXCLUDE (order_id, order_status, dim_is_five_star, dim_is_one_star))::DOUBLE
    FROM order_training_distance
) UNPIVOT (value FOR "variable" IN (COLUMNS(* EXCLUDE (row_no))))

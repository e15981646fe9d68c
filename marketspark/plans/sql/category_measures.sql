-- One row per categorised product and numeric column other than its quantity.
-- uses: product_economics
SELECT category, quantity, measure, value
FROM (
    SELECT category, quantity, COLUMNS(* EXCLUDE (product_id, category, quantity))::DOUBLE
    FROM product_economics
    WHERE category IS NOT NULL
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (category, quantity))))

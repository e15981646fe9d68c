-- uses: product_economics
WITH candidates AS (
    SELECT * REPLACE (round(profits, 4) AS profits)
    FROM product_economics
    WHERE category IS NOT NULL
),
ranked AS (
    SELECT *, 'best' AS side,
           row_number() OVER (PARTITION BY category ORDER BY profits DESC, product_id) AS place
    FROM candidates
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY category ORDER BY profits, product_id)
    FROM candidates
)
SELECT category, side, place::INT AS profit_rank, product_id, profits, sales, quantity, review_score
FROM ranked
WHERE place <= 10

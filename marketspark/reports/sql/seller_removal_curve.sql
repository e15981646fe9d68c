-- uses: seller_economics
SELECT seller_id,
       row_number() OVER (ORDER BY profits, seller_id) AS n_removed,
       profits,
       coalesce(sum(quantity) OVER later, 0)::BIGINT AS remaining_quantity,
       coalesce(sum(revenues) OVER later, 0) AS remaining_revenues,
       coalesce(sum(cost_of_reviews) OVER later, 0) AS remaining_cost,
       remaining_revenues - remaining_cost AS remaining_profits,
       profits < 0 AND coalesce(min(profits) OVER later, 0) >= 0 AS is_best_cut
FROM (
    SELECT seller_id, round(max(profits), 4) AS profits, max(quantity) AS quantity,
           max(revenues) AS revenues, max(cost_of_reviews) AS cost_of_reviews
    FROM seller_economics
    GROUP BY seller_id
)
WINDOW later AS (ORDER BY profits, seller_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)

-- uses: categorised_items
WITH shares AS (
    SELECT category, seller_id, sum(price) AS own,
           own / sum(own) OVER (PARTITION BY category) AS share
    FROM categorised_items
    WHERE category IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY category, seller_id
    HAVING own > 0
),
ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(share) OVER largest_first AS covered
    FROM shares
    WINDOW largest_first AS (PARTITION BY category ORDER BY own DESC, seller_id)
)
SELECT category,
       count(*) AS n_sellers,
       sum(own) AS sales,
       max(share) AS top_seller_share,
       sum(share * share) AS concentration,
       min(place) FILTER (round(covered, 9) >= 0.8) AS sellers_for_80_percent
FROM ranked
GROUP BY category

-- uses: review_training
SELECT product_category_name,
       review_score,
       count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category_name) AS share_of_category,
       count(*) FILTER (length_review > 0) AS n_comments,
       avg(length_review) FILTER (length_review > 0) AS mean_length,
       median(length_review) FILTER (length_review > 0) AS median_length
FROM review_training
GROUP BY product_category_name, review_score

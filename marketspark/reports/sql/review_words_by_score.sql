WITH mentions AS (
    SELECT review_score AS score,
           unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\pL\pM]+')))
               AS word
    FROM order_reviews
    WHERE review_score IS NOT NULL
)
SELECT word,
       count(*) AS n_reviews,
       avg(score) AS review_score,
       count(*) FILTER (score = 1) / count(*) AS share_of_one_stars,
       count(*) FILTER (score = 5) / count(*) AS share_of_five_stars
FROM mentions
GROUP BY word
HAVING count(*) >= 5

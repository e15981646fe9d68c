-- Where the stored reviews end and the stream begins does not change the result.
-- uses: stream_seller_review_cost
SELECT * FROM stream_seller_review_cost

-- uses: review_training
SELECT review_id, length_review, review_score FROM review_training

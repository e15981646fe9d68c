-- uses: category_statistics
SELECT * EXCLUDE (agg) FROM category_statistics WHERE agg = 'mean'

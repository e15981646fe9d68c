-- uses: category_statistics
SELECT * FROM category_statistics WHERE agg NOT IN ('mean', 'median', 'leaders')

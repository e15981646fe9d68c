-- The item rows with the English category of their product, null where there is none.
-- uses: clean_items, product_features
SELECT clean_items.*, category FROM clean_items LEFT JOIN product_features USING (product_id)

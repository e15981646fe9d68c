-- uses: product_price, product_quantity, product_sales
SELECT *
FROM product_price
JOIN product_quantity USING (product_id)
JOIN product_sales USING (product_id)

-- uses: seller_quantity, seller_sales
SELECT * FROM seller_quantity JOIN seller_sales USING (seller_id)

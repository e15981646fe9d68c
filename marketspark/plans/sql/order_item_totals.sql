-- uses: order_item_count, order_seller_count, order_price_freight
SELECT *
FROM order_item_count
JOIN order_seller_count USING (order_id)
JOIN order_price_freight USING (order_id)

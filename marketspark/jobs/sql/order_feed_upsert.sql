-- uses: latest_changes
SELECT *, if(order_id IN (SELECT order_id FROM market_orders), 'updated', 'inserted') AS outcome
FROM latest_changes
UNION ALL
SELECT *, NULL, 'kept' FROM market_orders ANTI JOIN latest_changes USING (order_id)

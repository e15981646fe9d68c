-- The item rows with NaN as null.
SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(freight_value), NULL, freight_value) AS freight_value
)
FROM order_items

-- How the inputs are stored does not change the result.
-- uses: order_training
SELECT * FROM order_training

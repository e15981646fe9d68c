-- uses: order_training_all
SELECT * FROM order_training_all WHERE order_status = 'delivered'

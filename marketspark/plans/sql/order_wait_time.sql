-- uses: order_wait_time_all
SELECT * FROM order_wait_time_all WHERE order_status = 'delivered'

SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers

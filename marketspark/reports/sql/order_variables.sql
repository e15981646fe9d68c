SELECT unnest([
    'wait_time', 'expected_wait_time', 'delay_vs_expected', 'review_score', 'number_of_items',
    'number_of_sellers', 'price', 'freight_value', 'distance_seller_customer'
]) AS "variable"

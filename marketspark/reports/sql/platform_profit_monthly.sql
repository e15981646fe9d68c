-- uses: clean_items, order_sellers, costed_reviews, seller_active_dates
WITH bookings AS (
    SELECT order_approved_at AS booked_at, price
    FROM clean_items
    JOIN market_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    UNION ALL BY NAME
    SELECT order_approved_at AS booked_at, cost
    FROM order_sellers
    JOIN market_orders USING (order_id)
    JOIN costed_reviews USING (order_id)
    UNION ALL BY NAME
    SELECT date_first_sale + INTERVAL 30 DAYS * unnest(range(greatest(1, months_on_platform::INT)))
               AS booked_at,
           80e0 AS fee
    FROM seller_active_dates
),
months AS (
    SELECT date_trunc('month', booked_at)::DATE AS month_start,
           coalesce(sum(price), 0) AS sales,
           coalesce(sum(fee), 0) AS subscription_fees,
           coalesce(sum(cost), 0) AS cost_of_reviews,
           0.1 * sales + subscription_fees AS revenues,
           revenues - cost_of_reviews AS profits
    FROM bookings
    WHERE booked_at IS NOT NULL
    GROUP BY month_start
)
SELECT *, sum(profits) OVER (ORDER BY month_start) AS cumulative_profits FROM months

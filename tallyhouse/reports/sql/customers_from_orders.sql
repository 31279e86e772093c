SELECT DISTINCT ON (customer_id) customer_id, order_date AS signup_date, order_id AS first_order_id,
       geo_id, channel_id AS acquisition_channel_id
FROM {staged_orders}
WHERE customer_id IS NOT NULL
ORDER BY customer_id, order_date, order_id, geo_id NULLS LAST, channel_id NULLS LAST

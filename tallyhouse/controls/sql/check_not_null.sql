WITH o AS {dedup_order_replays}
SELECT 'stg_orders' AS relation, 'order_id' AS column_name, 'error' AS severity,
       order_id AS row_id, customer_id, order_date AS row_date
FROM o WHERE order_id IS NULL
UNION ALL SELECT 'stg_orders', 'geo_id', 'warn', order_id, customer_id, order_date
FROM o WHERE geo_id IS NULL
UNION ALL SELECT 'stg_subscription_events', 'event_id', 'error', event_id, customer_id, event_date
FROM {dedup_event_replays} WHERE event_id IS NULL
UNION ALL
SELECT 'stg_customers', 'acquisition_channel_id', 'warn', customer_id, customer_id, signup_date
FROM {staged_customers} WHERE acquisition_channel_id IS NULL

WITH o AS {staged_orders}, e AS {staged_events},
keys (relation, column_name, id) AS (
    SELECT 'stg_geo', 'geo_id', list(geo_id) FROM raw_geo
    UNION ALL SELECT 'stg_channels', 'channel_id', list(channel_id) FROM raw_channels
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'stg_customers', 'customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id) FROM o
    UNION ALL SELECT 'stg_subscription_events', 'event_id', list(event_id) FROM e
    UNION ALL SELECT 'stg_returns_warranty', 'claim_id', list(claim_id) FROM raw_returns_warranty
),
counted AS (
    FROM {key_failures}
    UNION ALL SELECT 'stg_customers', 'relationships', 'geo_id', 'error', count(geo_id)
    FROM raw_customers ANTI JOIN raw_geo USING (geo_id)
    UNION ALL SELECT 'stg_orders', 'relationships', 'product_id', 'error', count(product_id)
    FROM o ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'stg_orders', 'relationships', 'customer_id', 'warn', count(customer_id)
    FROM o ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_subscription_events', 'relationships', 'customer_id', 'error', count(customer_id)
    FROM e ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'stg_returns_warranty', 'relationships', 'order_id', 'warn', count(order_id)
    FROM raw_returns_warranty ANTI JOIN o USING (order_id)
    UNION ALL SELECT 'stg_subscription_events', 'accepted_values', 'event_type', 'error',
                     count(DISTINCT event_type)
    FROM e WHERE event_type NOT IN ('signup', 'cancel')
    UNION ALL SELECT 'stg_customers', 'not_null', 'acquisition_channel_id', 'warn', count(*)
    FROM raw_customers WHERE acquisition_channel_id IS NULL
    UNION ALL SELECT 'stg_orders', 'not_null', 'geo_id', 'warn', count(*)
    FROM o WHERE geo_id IS NULL
    UNION ALL SELECT 'stg_orders', 'positive_values', '*', 'warn', count(*)
    FROM o WHERE least(quantity, unit_price) <= 0
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted

WITH o AS {dedup_order_replays},
unmatched (relation, column_name, severity, row_id, missing_value) AS (
    SELECT 'stg_customers', 'geo_id', 'error', customer_id, geo_id
    FROM raw_customers ANTI JOIN raw_geo USING (geo_id)
    UNION ALL SELECT 'stg_orders', 'product_id', 'error', order_id, product_id
    FROM o ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'stg_orders', 'customer_id', 'warn', order_id, customer_id
    FROM o ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'stg_subscription_events', 'customer_id', 'error', event_id, customer_id
    FROM {dedup_event_replays} ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'stg_returns_warranty', 'order_id', 'warn', claim_id, order_id
    FROM raw_returns_warranty ANTI JOIN o USING (order_id)
)
FROM unmatched WHERE missing_value IS NOT NULL

WITH counts(relation, rows_before, rows_after) AS (VALUES
    ('raw_geo', (SELECT count(*) FROM raw_geo), NULL),
    ('raw_channels', (SELECT count(*) FROM raw_channels), NULL),
    ('raw_products', (SELECT count(*) FROM raw_products), NULL),
    ('raw_customers', (SELECT count(*) FROM raw_customers), NULL),
    ('raw_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM {orders_received})),
    ('raw_subscription_events', (SELECT count(*) FROM raw_subscription_events),
        (SELECT count(*) FROM {events_received})),
    ('raw_returns_warranty', (SELECT count(*) FROM raw_returns_warranty), NULL),
    ('stg_geo', (SELECT count(*) FROM raw_geo), NULL),
    ('stg_channels', (SELECT count(*) FROM raw_channels), NULL),
    ('stg_products', (SELECT count(*) FROM raw_products), NULL),
    ('stg_customers', (SELECT count(*) FROM raw_customers), NULL),
    ('stg_orders', (SELECT count(*) FROM {staged_orders}),
        (SELECT count(*) FROM {dedup_order_replays})),
    ('stg_subscription_events', (SELECT count(*) FROM {staged_events}),
        (SELECT count(*) FROM {dedup_event_replays})),
    ('stg_returns_warranty', (SELECT count(*) FROM raw_returns_warranty), NULL),
    ('customer_snapshot', (SELECT count(*) FROM {customer_history}), NULL),
    ('dim_geo', (SELECT count(*) FROM raw_geo), NULL),
    ('dim_channel', (SELECT count(*) FROM raw_channels), NULL),
    ('dim_product', (SELECT count(*) FROM raw_products), NULL),
    ('dim_date', (SELECT count(*) FROM {calendar_days}), NULL),
    ('dim_customer', (SELECT count(*) FROM {dim_customer}), NULL),
    ('fct_orders', (SELECT count(*) FROM {fct_orders}), NULL),
    ('fct_subscription_events', (SELECT count(*) FROM {fct_subscription_events}), NULL),
    ('fct_returns_warranty', (SELECT count(*) FROM {fct_returns_warranty}), NULL),
    ('mart_revenue_summary', (SELECT count(*) FROM {mart_revenue_summary}), NULL),
    ('mart_subscription_metrics', (SELECT count(*) FROM {mart_subscription_metrics}), NULL),
    ('mart_warranty_rate', (SELECT count(*) FROM {mart_warranty_rate}), NULL)
)
SELECT relation, if(starts_with(relation, 'stg_'), 'view', 'table') AS kind, rows_before,
       coalesce(rows_after, rows_before) AS rows_after
FROM counts

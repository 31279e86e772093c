WITH o AS {fct_orders}, e AS {fct_subscription_events}, c AS {fct_returns_warranty},
customers AS {dim_customer},
keys (relation, column_name, id) AS (
    SELECT 'fct_orders', 'order_id', list(order_id) FROM o
    UNION ALL SELECT 'fct_subscription_events', 'event_id', list(event_id) FROM e
    UNION ALL SELECT 'fct_returns_warranty', 'claim_id', list(claim_id) FROM c
),
counted AS (
    FROM {key_failures}
    UNION ALL SELECT 'fct_orders', 'not_null', 'date_id', 'error', count(*) - count(date_id) FROM o
    UNION ALL SELECT 'fct_orders', 'not_null', 'customer_sk', 'warn', count(*) - count(customer_sk)
    FROM o
    UNION ALL SELECT 'fct_orders', 'relationships', 'customer_sk', 'error', count(customer_sk)
    FROM o ANTI JOIN customers USING (customer_sk)
    UNION ALL SELECT 'fct_subscription_events', 'not_null', 'date_id', 'error', count(*)
    FROM e WHERE date_id IS NULL
    UNION ALL SELECT 'fct_subscription_events', 'not_null', 'customer_sk', 'error', count(*)
    FROM e WHERE customer_sk IS NULL
    UNION ALL
    SELECT 'fct_subscription_events', 'relationships', 'customer_sk', 'error', count(customer_sk)
    FROM e ANTI JOIN customers USING (customer_sk)
    UNION ALL SELECT 'fct_returns_warranty', 'not_null', 'date_id', 'error', count(*)
    FROM c WHERE date_id IS NULL
    UNION ALL SELECT 'fct_returns_warranty', 'relationships', 'order_id', 'warn', count(order_id)
    FROM c ANTI JOIN o USING (order_id)
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted

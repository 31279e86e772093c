WITH o AS {staged_orders},
signups AS (FROM raw_subscription_events WHERE event_type = 'signup'),
counted (defect, affected, population) AS (
    SELECT 'orders_null_geo', count(*) - count(geo_id), count(*) FROM o
    UNION ALL SELECT 'orders_orphan_customer',
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customers)),
        count(*)
    FROM o
    UNION ALL SELECT 'orders_bad_value',
        count(*) FILTER (least(quantity, unit_price) <= 0), count(*)
    FROM o
    UNION ALL SELECT 'orders_duplicated', count(*) - count(DISTINCT r), count(DISTINCT r)
    FROM raw_orders r
    UNION ALL SELECT 'customers_null_channel', count(*) - count(acquisition_channel_id), count(*)
    FROM raw_customers
    UNION ALL
    SELECT 'subscriptions_duplicated_signup', count(*) - count(DISTINCT s), count(DISTINCT s)
    FROM signups s
    UNION ALL SELECT 'claims_orphan_order',
        count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)), count(*)
    FROM raw_returns_warranty
)
SELECT *, (100 * affected / nullif(population, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS rate_pct
FROM counted

WITH counts AS (
    SELECT (SELECT count(*) FROM raw_orders) AS order_rows,
           (SELECT count(*) FROM raw_customers) AS customers,
           count(*) AS event_rows,
           (SELECT count(*) FROM raw_returns_warranty) AS claim_rows,
           count(DISTINCT customer_id) FILTER (event_type = 'signup') AS subscribers
    FROM raw_subscription_events
)
SELECT *,
       (order_rows / nullif(customers, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS orders_per_customer,
       (100 * subscribers / nullif(customers, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS attach_rate_pct
FROM counts

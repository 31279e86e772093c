WITH dated (table_name, day) AS (
    SELECT 'raw_orders', order_date::DATE FROM raw_orders
    UNION ALL SELECT 'raw_subscription_events', event_date::DATE FROM raw_subscription_events
    UNION ALL SELECT 'raw_returns_warranty', claim_date::DATE FROM raw_returns_warranty
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (day <= '2025-06-15') AS kept_rows,
       count(*) FILTER (day > '2025-06-15') AS dropped_rows,
       max(day) FILTER (day <= '2025-06-15') AS last_kept_date
FROM dated
GROUP BY ALL

WITH cells AS (
    SELECT 'stg_geo' AS relation, [*COLUMNS(*)]::VARCHAR[] AS cells, NULL::DATE AS day
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {staged_geo})
    UNION ALL SELECT 'stg_channels', [*COLUMNS(*)], NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_channels)
    UNION ALL SELECT 'stg_products', [*COLUMNS(*)], NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNION ALL SELECT 'stg_customers', [*COLUMNS(*)], signup_date::DATE
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {staged_customers})
    UNION ALL SELECT 'stg_orders', [*COLUMNS(*)], order_date::DATE
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {staged_orders})
    UNION ALL SELECT 'stg_subscription_events', [*COLUMNS(*)], event_date::DATE
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {staged_events})
    UNION ALL SELECT 'stg_returns_warranty', [*COLUMNS(*)], claim_date::DATE
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {staged_claims})
),
raw (relation, raw_rows) AS (
    SELECT 'stg_geo', count(*) FROM raw_geo
    UNION ALL SELECT 'stg_channels', count(*) FROM raw_channels
    UNION ALL SELECT 'stg_products', count(*) FROM raw_products
    UNION ALL SELECT 'stg_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'stg_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'stg_subscription_events', count(*) FROM raw_subscription_events
    UNION ALL SELECT 'stg_returns_warranty', count(*) FROM raw_returns_warranty
)
SELECT relation, raw_rows, count(cells) AS staged_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       min(day) AS first_date, max(day) AS last_date
FROM raw LEFT JOIN cells USING (relation)
GROUP BY ALL

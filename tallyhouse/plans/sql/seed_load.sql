-- Each table gets one extra row of nulls, which keeps the columns of an empty table in the result.
WITH cells AS (
    SELECT 'raw_geo' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_geo UNION ALL BY NAME SELECT NULL AS geo_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_channels', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_channels UNION ALL BY NAME SELECT NULL AS channel_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_products', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_products UNION ALL BY NAME SELECT NULL AS product_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_customers', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_customers UNION ALL BY NAME SELECT NULL AS customer_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_orders', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_orders UNION ALL BY NAME SELECT NULL AS order_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_subscription_events', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_subscription_events
        UNION ALL BY NAME SELECT NULL AS event_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_returns_warranty', * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM raw_returns_warranty
        UNION ALL BY NAME SELECT NULL AS claim_id
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) - 1 AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       CASE WHEN column_name IN ('country', 'region', 'state', 'channel_name', 'ring_model',
                                 'color', 'event_type', 'claim_type', 'resolution')
            THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_chars
FROM cells
GROUP BY table_name, column_name

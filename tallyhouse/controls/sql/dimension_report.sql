WITH customers AS {dim_customer},
keys (relation, column_name, id) AS (
    SELECT 'dim_customer', 'customer_sk', list(customer_sk) FROM customers
    UNION ALL SELECT 'dim_date', 'date_id', list(date_day::VARCHAR) FROM {calendar_days}
    UNION ALL SELECT 'dim_geo', 'geo_id', list(geo_id::VARCHAR) FROM raw_geo
    UNION ALL SELECT 'dim_channel', 'channel_id', list(channel_id::VARCHAR) FROM raw_channels
    UNION ALL SELECT 'dim_product', 'product_id', list(product_id::VARCHAR) FROM raw_products
),
counted AS (
    FROM {key_failures}
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_id', 'error', count(*)
    FROM customers WHERE customer_id IS NULL
)
SELECT relation, control, counted.column_name, severity, coalesce(len(id), 0) AS rows_checked,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counted JOIN keys USING (relation)

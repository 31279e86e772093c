-- A relation is skipped exactly if one of its direct or indirect inputs fails an error control.
WITH report AS {control_suite},
relations (relation, upstream, row_count) AS (
    SELECT 'stg_geo', [], count(*) FROM raw_geo
    UNION ALL SELECT 'stg_channels', [], count(*) FROM raw_channels
    UNION ALL SELECT 'stg_products', [], count(*) FROM raw_products
    UNION ALL SELECT 'stg_customers', [], count(*) FROM raw_customers
    UNION ALL SELECT 'stg_orders', [], count(*) FROM {staged_orders}
    UNION ALL SELECT 'stg_subscription_events', [], count(*) FROM {staged_events}
    UNION ALL SELECT 'stg_returns_warranty', [], count(*) FROM raw_returns_warranty
    UNION ALL SELECT 'customer_snapshot', ['stg_customers'], count(*) FROM {customer_history}
    UNION ALL SELECT 'dim_geo', ['stg_geo'], count(*) FROM raw_geo
    UNION ALL SELECT 'dim_channel', ['stg_channels'], count(*) FROM raw_channels
    UNION ALL SELECT 'dim_product', ['stg_products'], count(*) FROM raw_products
    UNION ALL SELECT 'dim_date', [], count(*) FROM {calendar_days}
    UNION ALL SELECT 'dim_customer', ['stg_customers'], count(*) FROM {customer_history}
    UNION ALL SELECT 'fct_orders', ['stg_orders', 'stg_customers', 'dim_customer'], count(*)
    FROM {staged_orders}
    UNION ALL SELECT 'fct_subscription_events',
        ['stg_subscription_events', 'stg_customers', 'dim_customer'], count(*)
    FROM {staged_events}
    UNION ALL SELECT 'fct_returns_warranty', ['stg_returns_warranty'], count(*)
    FROM raw_returns_warranty
    UNION ALL SELECT 'mart_revenue_summary',
        ['fct_orders', 'stg_orders', 'stg_customers', 'dim_customer'], count(*)
    FROM {mart_revenue_summary}
    UNION ALL SELECT 'mart_subscription_metrics',
        ['fct_subscription_events', 'stg_subscription_events', 'stg_customers', 'dim_customer'],
        count(*)
    FROM {calendar_months}
    UNION ALL SELECT 'mart_warranty_rate',
        ['fct_orders', 'stg_orders', 'stg_customers', 'dim_customer', 'fct_returns_warranty',
         'stg_returns_warranty'], count(*)
    FROM {mart_revenue_summary}
),
judged AS (
    SELECT *,
           EXISTS (FROM report WHERE status = 'error' AND relation IN r.upstream) AS skipped,
           (SELECT count(*) FROM report WHERE status = 'error' AND relation = r.relation) AS errors,
           EXISTS (FROM report WHERE status = 'warn' AND relation = r.relation) AS warned
    FROM relations r
)
SELECT relation,
       CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'failed' WHEN warned THEN 'warned'
            ELSE 'built' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, errors::INT) AS failed_controls
FROM judged

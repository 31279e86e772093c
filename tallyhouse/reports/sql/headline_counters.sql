WITH sales AS (
    SELECT DATE '2025-12-01' AS as_of_month, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs
    FROM {calendar_orders}
)
SELECT sales.*,
       (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS gross_margin_pct,
       arr, active_subscribers_eom AS active_members, churn_rate_pct
FROM sales JOIN {mart_subscription_metrics} ON month_start = as_of_month

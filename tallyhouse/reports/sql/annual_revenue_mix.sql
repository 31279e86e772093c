WITH years AS (
    SELECT year(month_start)::INT AS year, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS hardware,
           sum(mrr)::DECIMAL(18, 2) AS memberships
    FROM {kpi_trends} GROUP BY ALL
)
SELECT y.year, y.hardware AS hardware_revenue,
       (100 * (y.hardware - p.hardware) / nullif(p.hardware, 0))::DECIMAL(28, 10)::DECIMAL(18, 1)
           AS hardware_growth_pct,
       y.memberships AS subscription_revenue,
       (100 * y.memberships / nullif(y.hardware + y.memberships, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS subscription_share_pct
FROM years y LEFT JOIN years p ON p.year = y.year - 1

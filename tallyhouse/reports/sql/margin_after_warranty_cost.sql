WITH months AS (
    SELECT month_start, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs,
           coalesce(sum(cost_to_company), 0)::DECIMAL(18, 2) AS warranty_cost
    FROM (
        FROM {calendar_orders}
        UNION ALL BY NAME FROM {calendar_claims} WHERE claim_type = 'warranty'
    )
    GROUP BY ALL
)
SELECT *,
       (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS gross_margin_pct,
       (100 * (revenue - cogs - warranty_cost) / nullif(revenue, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS margin_after_warranty_pct
FROM months

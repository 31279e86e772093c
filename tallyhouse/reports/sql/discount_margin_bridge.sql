WITH months AS (
    SELECT month_start, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs,
           coalesce(sum(quantity * discount_amount), 0)::DECIMAL(18, 2) AS discount_value,
           100 * count(*) FILTER (discount_amount > 0) / count(*) AS discounted
    FROM {calendar_orders} GROUP BY ALL
)
SELECT month_start, revenue + discount_value AS list_revenue, discount_value, revenue, cogs,
       (100 * (list_revenue - cogs) / nullif(list_revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS list_margin_pct,
       (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS realized_margin_pct,
       list_margin_pct - realized_margin_pct AS margin_gap_points,
       discounted::DECIMAL(28, 10)::DECIMAL(18, 2) AS discounted_lines_pct
FROM months

WITH totals AS (
    SELECT month_start, channel_id, count(*) AS order_lines,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs
    FROM {calendar_orders} GROUP BY ALL
)
SELECT *, (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
    AS gross_margin_pct
FROM totals

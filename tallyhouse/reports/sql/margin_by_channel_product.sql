WITH sliced AS (
    SELECT printf('FY%d-Q%d', year(order_date), quarter(order_date)) AS fiscal_period,
           ['channel_model', 'channel', 'model', 'total'][grouping(channel_name, ring_model) + 1]
               AS level,
           channel_name, ring_model, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs
    FROM {calendar_orders}
    LEFT JOIN raw_channels USING (channel_id)
    LEFT JOIN raw_products USING (product_id)
    GROUP BY fiscal_period, CUBE (channel_name, ring_model)
)
SELECT *, (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
    AS gross_margin_pct
FROM sliced

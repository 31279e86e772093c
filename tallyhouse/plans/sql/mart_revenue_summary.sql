-- DuckDB divides in floating point. Going through ten decimals restores exact halves for rounding.
WITH months AS (
    SELECT month_start, sum(revenue)::DECIMAL(18, 2) AS revenue, sum(cogs)::DECIMAL(18, 2) AS cogs,
           sum(quantity)::BIGINT AS units_sold, row_number() OVER (ORDER BY month_start) AS n
    FROM {calendar_orders}
    GROUP BY month_start
)
SELECT m.month_start,
       printf('FY%d-Q%d', year(m.month_start), quarter(m.month_start)) AS fiscal_period,
       m.revenue, m.cogs, m.revenue - m.cogs AS gross_profit,
       (100 * gross_profit / nullif(m.revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS gross_margin_pct,
       m.units_sold,
       (100 * (m.revenue - a.revenue) / nullif(a.revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 1)
           AS revenue_mom_pct,
       (100 * (m.revenue - b.revenue) / nullif(b.revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 1)
           AS revenue_yoy_pct
FROM months m LEFT JOIN months a ON a.n = m.n - 1 LEFT JOIN months b ON b.n = m.n - 12

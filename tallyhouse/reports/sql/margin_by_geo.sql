WITH sliced AS (
    SELECT month_start,
           CASE grouping(country, region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
                WHEN 3 THEN 'country' ELSE 'total' END AS level,
           country, region, state, count(*) AS order_lines,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs
    FROM {calendar_orders} LEFT JOIN {staged_geo} USING (geo_id)
    GROUP BY month_start, ROLLUP (country, region, state)
)
SELECT *, (100 * (revenue - cogs) / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
    AS gross_margin_pct
FROM sliced

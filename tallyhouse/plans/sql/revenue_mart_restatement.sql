WITH arrivals AS (
    SELECT * EXCLUDE (delivered_at), min(coalesce(delivered_at, '-infinity')) AS arrived_at
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_deliveries)
    GROUP BY ALL
),
lines AS (
    SELECT arrived_at, month_start, quantity * unit_price AS revenue, quantity * unit_cost AS cogs
    FROM arrivals JOIN {calendar_days} ON order_date::DATE = date_day
),
restated AS (
    SELECT arrived_at AS delivered_at, month_start, count(*) AS new_lines
    FROM lines WHERE isfinite(arrived_at) GROUP BY ALL
)
SELECT delivered_at, month_start, new_lines,
       coalesce(sum(revenue) FILTER (arrived_at < delivered_at), 0)::DECIMAL(18, 2)
           AS revenue_before,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_after,
       coalesce(sum(cogs) FILTER (arrived_at < delivered_at), 0)::DECIMAL(18, 2) AS cogs_before,
       coalesce(sum(cogs), 0)::DECIMAL(18, 2) AS cogs_after
FROM restated JOIN lines USING (month_start)
WHERE arrived_at <= delivered_at
GROUP BY 1, 2, 3

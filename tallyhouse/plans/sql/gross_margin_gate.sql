WITH candidates AS (
    SELECT 0 AS candidate, NULL AS delivered_at
    UNION ALL
    SELECT DISTINCT dense_rank() OVER (ORDER BY delivered_at), delivered_at FROM order_deliveries
),
lines AS (
    SELECT DISTINCT candidate, o.* EXCLUDE (delivered_at)
    FROM candidates c
    JOIN (FROM raw_orders UNION ALL BY NAME FROM order_deliveries) o
        ON o.delivered_at IS NULL OR o.delivered_at = c.delivered_at
),
line_checks AS (
    SELECT candidate, sum(quantity * unit_price) AS line_revenue,
           count(order_id) > count(DISTINCT order_id) AS repeated,
           bool_or(product_id NOT IN (SELECT product_id FROM raw_products)) AS unknown,
           bool_or(least(quantity, unit_price) <= 0) AS bad, bool_or(geo_id IS NULL) AS no_geo
    FROM lines GROUP BY candidate
),
months AS (
    SELECT candidate, sum(quantity * unit_price) AS revenue, sum(quantity * unit_cost) AS cogs,
           sum(quantity) AS units
    FROM lines WHERE order_date[:4] IN ('2024', '2025') GROUP BY candidate, order_date[:7]
),
mart_checks AS (
    SELECT candidate, sum(revenue)::DECIMAL(18, 2) AS mart_revenue,
           bool_or(revenue IS NULL) AS no_revenue, bool_or(units IS NULL) AS no_units,
           bool_or(cogs / nullif(revenue, 0) IS NULL) AS no_margin
    FROM months GROUP BY candidate
)
SELECT candidate::INT AS candidate, mart_revenue,
       len([1 FOR fault IN [repeated, unknown, abs(mart_revenue - line_revenue) > 0.01, no_revenue,
                            no_units, no_margin] IF fault])::INT AS failed_errors,
       len([1 FOR fault IN [bad, no_geo] IF fault])::INT AS failed_warnings,
       failed_errors = 0 AS published
FROM candidates LEFT JOIN line_checks USING (candidate) LEFT JOIN mart_checks USING (candidate)

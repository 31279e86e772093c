WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY delivered_at, order_id) AS sharing
    FROM (SELECT *, count(*) AS copies FROM order_deliveries GROUP BY ALL)
),
counted AS (
    SELECT delivered_at, sum(copies)::BIGINT AS raw_rows, count(*) AS order_lines,
           count(*) - count(order_id) AS null_ids,
           count(DISTINCT order_id) FILTER (sharing > 1) AS conflicting_ids,
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM raw_products))
               AS unknown_products,
           count(*) FILTER (order_date[:4] NOT IN ('2024', '2025')) AS outside_calendar,
           count(*) - count(geo_id) AS null_geos,
           count(*) FILTER (least(quantity, unit_price) <= 0) AS bad_values
    FROM lines GROUP BY delivered_at
)
SELECT *, CASE WHEN greatest(null_ids, conflicting_ids, unknown_products, outside_calendar) > 0
                   THEN 'error'
               WHEN greatest(null_geos, bad_values) > 0 THEN 'warn'
               ELSE 'pass' END AS verdict
FROM counted

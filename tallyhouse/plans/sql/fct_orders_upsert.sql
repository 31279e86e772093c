WITH accepted AS (
    FROM (SELECT DISTINCT * FROM order_deliveries WHERE order_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY delivered_at, order_id) = 1
),
merged AS (
    (SELECT DISTINCT ON (order_id) * FROM accepted ORDER BY order_id, delivered_at DESC)
    UNION ALL BY NAME
    (SELECT DISTINCT * FROM raw_orders ANTI JOIN accepted USING (order_id))
)
SELECT * EXCLUDE (delivered_at) REPLACE (order_date::DATE AS order_date),
       quantity * unit_price AS revenue, quantity * unit_cost AS cogs, delivered_at
FROM merged

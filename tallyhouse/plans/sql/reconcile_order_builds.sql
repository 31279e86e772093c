WITH a AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS month_start,
           sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(18, 2) AS revenue,
           sum(cogs)::DECIMAL(18, 2) AS cogs
    FROM {priced_orders} GROUP BY 1, 2
),
b AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS month_start,
           sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(18, 2) AS revenue,
           sum(cogs)::DECIMAL(18, 2) AS cogs
    FROM {fct_orders_upsert} GROUP BY 1, 2
)
SELECT order_id, month_start,
       CASE WHEN b.order_id IS NULL THEN 'only_a' WHEN a.order_id IS NULL THEN 'only_b'
            WHEN a.units IS DISTINCT FROM b.units
              OR coalesce(abs(a.revenue - b.revenue) > 0.01, a.revenue IS DISTINCT FROM b.revenue)
              OR coalesce(abs(a.cogs - b.cogs) > 0.01, a.cogs IS DISTINCT FROM b.cogs)
                THEN 'differs' END AS status,
       a.units AS units_a, b.units AS units_b, a.revenue AS revenue_a, b.revenue AS revenue_b,
       a.cogs AS cogs_a, b.cogs AS cogs_b
FROM a FULL JOIN b USING (order_id, month_start)
WHERE status IS NOT NULL

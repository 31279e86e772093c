WITH received AS (
    SELECT *, quantity * unit_price::DECIMAL(24, 2) AS revenue,
           'FY' || year(order_date::DATE) || '-Q' || quarter(order_date::DATE) AS fiscal_period,
           order_date BETWEEN '2024-01-01' AND '2025-12-31' AS in_calendar
    FROM {orders_received}
),
lines AS (SELECT DISTINCT * FROM received),
fates AS (
    SELECT fiscal_period, revenue, if(in_calendar, 'reported', 'off calendar') AS fate FROM lines
    UNION ALL
    SELECT fiscal_period, revenue, 'replayed' FROM (FROM received EXCEPT ALL FROM lines)
)
SELECT fiscal_period,
       count(*) AS received_rows,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS received_revenue,
       count(*) FILTER (fate = 'replayed') AS replayed_rows,
       coalesce(sum(revenue) FILTER (fate = 'replayed'), 0)::DECIMAL(18, 2) AS replayed_revenue,
       count(*) FILTER (fate = 'off calendar') AS off_calendar_rows,
       coalesce(sum(revenue) FILTER (fate = 'off calendar'), 0)::DECIMAL(18, 2)
           AS off_calendar_revenue,
       count(*) FILTER (fate = 'reported') AS reported_rows,
       coalesce(sum(revenue) FILTER (fate = 'reported'), 0)::DECIMAL(18, 2) AS reported_revenue
FROM fates
GROUP BY fiscal_period

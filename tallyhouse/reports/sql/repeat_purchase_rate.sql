WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n
    FROM {staged_orders}
    WHERE customer_id IS NOT NULL
)
SELECT month_start, count(*) AS order_lines, count(*) FILTER (n = 1) AS new_buyers,
       count(DISTINCT customer_id) - new_buyers AS returning_buyers,
       (100 * count(*) FILTER (n > 1) / count(*))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS repeat_rate_pct
FROM numbered JOIN {calendar_days} ON order_date = date_day
GROUP BY month_start

WITH lines AS {calendar_orders},
sales AS (
    SELECT customer_id, count(*) AS n, sum(revenue) AS sold, sum(cogs) AS spent
    FROM lines GROUP BY ALL
),
balances AS (
    SELECT customer_id, sum(mrr_delta) AS billed
    FROM {calendar_events} e JOIN {calendar_months} m ON e.month_start <= m.month_start
    GROUP BY ALL
),
claimed AS (
    SELECT (SELECT min(customer_id) FROM lines WHERE order_id = c.order_id) AS customer_id,
           sum(cost_to_company) AS paid
    FROM {calendar_claims} c GROUP BY 1
)
SELECT customer_id, coalesce(n, 0) AS order_lines, coalesce(sold, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(spent, 0)::DECIMAL(18, 2) AS cogs,
       coalesce(billed, 0)::DECIMAL(18, 2) AS subscription_revenue,
       coalesce(paid, 0)::DECIMAL(18, 2) AS claim_cost,
       revenue - cogs + subscription_revenue - claim_cost AS contribution
FROM raw_customers
LEFT JOIN sales USING (customer_id)
LEFT JOIN balances USING (customer_id)
LEFT JOIN claimed USING (customer_id)

SELECT (sum(revenue) FILTER (year(order_date) IN (2024, 2025)))::DECIMAL(18, 2) AS mart_revenue,
       sum(revenue)::DECIMAL(18, 2) AS fct_revenue, mart_revenue - fct_revenue AS diff
FROM {priced_orders}
HAVING diff NOT BETWEEN -0.01 AND 0.01

WITH gaps AS (
    SELECT month_start, product_id, quantity,
           unit_price + discount_amount - list_price AS price_gap,
           o.unit_cost - p.unit_cost AS cost_gap
    FROM {calendar_orders} o JOIN raw_products p USING (product_id)
)
SELECT month_start, product_id, count(*) AS order_lines,
       count(*) FILTER (abs(price_gap) > 0.01) AS price_mismatches,
       count(*) FILTER (abs(cost_gap) > 0.01) AS cost_mismatches,
       coalesce(sum(quantity * price_gap), 0)::DECIMAL(18, 2) AS price_variance,
       coalesce(sum(quantity * cost_gap), 0)::DECIMAL(18, 2) AS cost_variance
FROM gaps
GROUP BY ALL

WITH claims AS (
    SELECT *, (SELECT min(product_id) FROM raw_orders WHERE order_id = c.order_id) AS product_id
    FROM {calendar_claims} c
    WHERE claim_type IN ('warranty', 'return')
)
SELECT month_start, product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       count(*) FILTER (claim_type = 'warranty') AS warranty_claims,
       count(*) FILTER (claim_type = 'return') AS return_claims,
       coalesce(sum(cost_to_company), 0)::DECIMAL(18, 2) AS claim_cost,
       (100 * warranty_claims / nullif(units_sold, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS warranty_rate_pct
FROM (FROM {calendar_orders} UNION ALL BY NAME FROM claims)
GROUP BY 1, 2

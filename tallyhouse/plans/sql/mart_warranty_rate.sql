SELECT month_start, units_sold,
       count(*) FILTER (claim_type = 'warranty') AS warranty_claims,
       count(*) FILTER (claim_type = 'return') AS return_claims,
       (100 * warranty_claims / nullif(units_sold, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS warranty_rate_pct
FROM {mart_revenue_summary} LEFT JOIN {calendar_claims} USING (month_start)
GROUP BY month_start, units_sold

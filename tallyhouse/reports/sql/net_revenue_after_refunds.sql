WITH months AS (
    SELECT month_start, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM {calendar_orders} GROUP BY ALL
)
SELECT month_start, revenue, count(claim_id) AS refund_claims,
       coalesce(sum(cost_to_company), 0)::DECIMAL(18, 2) AS refunds,
       revenue - refunds AS net_revenue,
       (100 * refunds / nullif(revenue, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS refund_rate_pct
FROM months LEFT JOIN {claims_with_cohort} ON cohort_month = month_start AND claim_type = 'return'
GROUP BY month_start, revenue

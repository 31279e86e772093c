WITH stored (relation, row_count, total) AS (
    SELECT 'fct_orders', count(*), sum(revenue) FROM {priced_orders}
    UNION ALL SELECT 'fct_subscription_events', count(*), sum(mrr_delta) FROM {staged_events}
    UNION ALL SELECT 'fct_returns_warranty', count(*), sum(cost_to_company) FROM {staged_claims}
    UNION ALL SELECT 'mart_revenue_summary', count(*), sum(revenue) FROM {mart_revenue_summary}
    UNION ALL SELECT 'mart_subscription_metrics', count(*), sum(mrr)
    FROM {mart_subscription_metrics}
    UNION ALL SELECT 'mart_warranty_rate', count(*), sum(warranty_claims)::BIGINT
    FROM {mart_warranty_rate}
)
SELECT relation, stored.row_count, coalesce(total, 0)::DECIMAL(18, 2) AS total,
       if(starts_with(relation, 'fct_'), 1, 2) AS written_in_run
FROM stored JOIN {build_outcome} USING (relation)
WHERE status != 'skipped'

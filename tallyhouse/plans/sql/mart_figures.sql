FROM (
    SELECT 'mart_revenue_summary' AS mart, month_start,
           COLUMNS(['revenue', 'cogs', 'units_sold'])::DECIMAL(18, 2)
    FROM {mart_revenue_summary}
) UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, cogs, units_sold))
UNION ALL
FROM (
    SELECT 'mart_subscription_metrics', month_start,
           COLUMNS(['active_subscribers_eom', 'mrr'])::DECIMAL(18, 2)
    FROM {mart_subscription_metrics}
) UNPIVOT INCLUDE NULLS (value FOR measure IN (active_subscribers_eom, mrr))
UNION ALL
FROM (
    SELECT 'mart_warranty_rate', month_start,
           COLUMNS(['warranty_claims', 'return_claims'])::DECIMAL(18, 2)
    FROM {mart_warranty_rate}
) UNPIVOT INCLUDE NULLS (value FOR measure IN (warranty_claims, return_claims))

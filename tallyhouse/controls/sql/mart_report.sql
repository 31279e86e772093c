WITH r AS {mart_revenue_summary}, s AS {mart_subscription_metrics}, w AS {mart_warranty_rate},
keys (relation, column_name, id) AS (
    SELECT 'mart_revenue_summary', 'month_start', list(month_start) FROM r
    UNION ALL SELECT 'mart_subscription_metrics', 'month_start', list(month_start) FROM s
    UNION ALL SELECT 'mart_warranty_rate', 'month_start', list(month_start) FROM w
),
null_counts AS (
    SELECT 'mart_revenue_summary' AS relation,
           count(*) - count(COLUMNS(['revenue', 'gross_margin_pct', 'units_sold']))
    FROM r
    UNION ALL BY NAME
    SELECT 'mart_subscription_metrics' AS relation,
           count(*) - count(COLUMNS(['active_subscribers_eom', 'mrr', 'arr']))
    FROM s
    UNION ALL BY NAME
    SELECT 'mart_warranty_rate' AS relation,
           count(*) - count(COLUMNS(['units_sold', 'warranty_rate_pct']))
    FROM w
),
counted AS (
    FROM {key_failures}
    UNION ALL SELECT relation, 'not_null', name, 'error', value
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (relation)))
    UNION ALL SELECT 'mart_revenue_summary', 'revenue_reconciles', '*', 'error', count(*)
    FROM {revenue_gap}
    UNION ALL SELECT 'mart_subscription_metrics', 'mrr_ties', '*', 'error', count(*) FROM {mrr_gaps}
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted

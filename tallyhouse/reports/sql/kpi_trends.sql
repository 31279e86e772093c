SELECT month_start, revenue, gross_margin_pct, revenue_mom_pct, revenue_yoy_pct,
       active_subscribers_eom, new_subscribers - churned_subscribers AS net_new_subscribers,
       mrr, churn_rate_pct, warranty_rate_pct
FROM {mart_subscription_metrics}
LEFT JOIN {mart_revenue_summary} USING (month_start)
LEFT JOIN {mart_warranty_rate} USING (month_start)

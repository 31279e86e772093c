SELECT month_start, mrr, active_subscribers_eom,
       (5.99 * active_subscribers_eom)::DECIMAL(18, 2) AS expected_mrr
FROM {mart_subscription_metrics}
WHERE mrr NOT BETWEEN expected_mrr - 0.01 AND expected_mrr + 0.01

SELECT c.*, cohort_month, greatest(date_diff('month', cohort_month, claim_date), 0) AS claim_age
FROM {staged_claims} c
JOIN (SELECT order_id, min(month_start) AS cohort_month FROM {calendar_orders} GROUP BY ALL)
    USING (order_id)

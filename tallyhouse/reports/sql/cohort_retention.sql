SELECT cohort_month, month_start,
       date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(*) AS cohort_size, count(*) FILTER (is_active) AS active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(28, 10)::DECIMAL(18, 2) AS retention_pct
FROM {month_end_members}
GROUP BY 1, 2

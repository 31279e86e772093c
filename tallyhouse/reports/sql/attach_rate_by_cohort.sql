WITH lags AS (
    SELECT month_start AS cohort_month, acquisition_channel_id,
           (SELECT min(event_date) FROM {staged_events} e
            WHERE e.customer_id = c.customer_id AND event_type = 'signup'
              AND event_date BETWEEN signup_date AND signup_date + 30) - signup_date AS days
    FROM {staged_customers} c JOIN {calendar_days} ON signup_date = date_day
)
SELECT cohort_month, acquisition_channel_id, count(*) AS customers, count(days) AS attached,
       (100 * attached / customers)::DECIMAL(28, 10)::DECIMAL(18, 2) AS attach_rate_pct,
       avg(days) AS mean_lag_days, last_day(cohort_month) + 30 > DATE '2025-12-31' AS is_immature
FROM lags
GROUP BY 1, 2

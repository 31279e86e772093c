WITH counted AS (
    SELECT m.month_start,
           count(*) FILTER (event_type = 'signup' AND e.month_start = m.month_start)
               AS new_subscribers,
           count(*) FILTER (event_type = 'cancel' AND e.month_start = m.month_start)
               AS churned_subscribers,
           count(*) FILTER (event_type = 'signup') - count(*) FILTER (event_type = 'cancel')
               AS closing,
           coalesce(sum(mrr_delta), 0)::DECIMAL(18, 2) AS mrr
    FROM {calendar_months} m LEFT JOIN {calendar_events} e ON e.month_start <= m.month_start
    GROUP BY m.month_start
)
SELECT month_start, new_subscribers, churned_subscribers,
       closing - new_subscribers + churned_subscribers AS active_subscribers_bom,
       closing AS active_subscribers_eom, mrr, 12 * mrr AS arr,
       (100 * churned_subscribers / nullif(active_subscribers_bom, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS churn_rate_pct
FROM counted

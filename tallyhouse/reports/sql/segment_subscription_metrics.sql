WITH moved AS (
    SELECT geo_id, acquisition_channel_id, month_start AS moved_in,
           count(*) FILTER (event_type = 'signup') AS signups,
           count(*) FILTER (event_type = 'cancel') AS cancels, sum(mrr_delta) AS change
    FROM {calendar_events} LEFT JOIN {first_customer_versions} USING (customer_id)
    GROUP BY ALL
)
SELECT geo_id, acquisition_channel_id, month_start,
       sum(if(moved_in = month_start, signups, 0))::BIGINT AS new_subscribers,
       sum(if(moved_in = month_start, cancels, 0))::BIGINT AS churned_subscribers,
       sum(if(moved_in < month_start, signups - cancels, 0))::BIGINT AS active_subscribers_bom,
       sum(if(moved_in <= month_start, signups - cancels, 0))::BIGINT AS active_subscribers_eom,
       coalesce(sum(change) FILTER (moved_in <= month_start), 0)::DECIMAL(18, 2) AS mrr,
       12 * mrr AS arr,
       (100 * churned_subscribers / nullif(active_subscribers_bom, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS churn_rate_pct
FROM (SELECT *, unnest((SELECT list(month_start) FROM {calendar_months})) AS month_start FROM moved)
GROUP BY 1, 2, 3

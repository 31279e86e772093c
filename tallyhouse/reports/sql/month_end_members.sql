-- One row per customer with a signup and month from its first signup on.
WITH events AS {membership_events},
cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month
    FROM events WHERE event_type = 'signup' GROUP BY ALL
)
SELECT customer_id, cohort_month, m.month_start,
       last(event_type ORDER BY event_date, event_id, event_type DESC) = 'signup' AS is_active
FROM cohorts
JOIN events e USING (customer_id)
JOIN {calendar_months} m ON m.month_start >= greatest(cohort_month, e.month_start)
GROUP BY 1, 2, 3

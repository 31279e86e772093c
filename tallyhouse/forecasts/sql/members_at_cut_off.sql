WITH events AS {membership_events},
latest AS (
    SELECT DISTINCT ON (customer_id) * FROM events WHERE event_date <= '2025-09-30'
    ORDER BY customer_id, event_date DESC, event_id DESC, event_type
)
SELECT customer_id, DATE '2025-09-30' - event_date AS tenure_days,
       customer_id IN (SELECT customer_id FROM events WHERE event_type = 'cancel'
                       AND event_date BETWEEN '2025-10-01' AND '2025-12-29') AS churned
FROM latest WHERE event_type = 'signup'

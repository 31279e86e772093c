SELECT customer_id, event_id, event_date,
       if(event_type = 'signup', 'signup_while_active', 'cancel_while_inactive') AS issue,
       lag(event_date) OVER w AS previous_date
FROM {staged_events}
WHERE customer_id IS NOT NULL AND event_type IN ('signup', 'cancel')
WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, event_id, event_type DESC)
QUALIFY event_type = lag(event_type, 1, 'cancel') OVER w

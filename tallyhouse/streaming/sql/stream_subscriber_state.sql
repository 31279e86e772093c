SELECT DISTINCT ON (customer_id) customer_id, event_type = 'signup' AS is_active,
       min(event_date) FILTER (event_type = 'signup') OVER (PARTITION BY customer_id)
           AS first_signup_date,
       event_date AS last_event_date, event_id AS last_event_id
FROM {staged_events}
WHERE customer_id IS NOT NULL AND event_type IN ('signup', 'cancel')
ORDER BY customer_id, event_date DESC, event_id DESC, event_type

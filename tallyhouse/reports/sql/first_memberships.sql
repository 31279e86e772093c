WITH events AS {membership_events},
starts AS (
    SELECT customer_id, min(event_date) AS start_date
    FROM events WHERE event_type = 'signup' GROUP BY ALL
)
SELECT s.customer_id, start_date, min(event_date) AS end_date
FROM starts s
LEFT JOIN events e
    ON e.customer_id = s.customer_id AND event_type = 'cancel' AND event_date >= start_date
GROUP BY ALL

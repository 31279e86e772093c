SELECT DISTINCT * REPLACE (event_date::DATE AS event_date) FROM raw_subscription_events

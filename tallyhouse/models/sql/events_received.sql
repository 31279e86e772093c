-- Stands in for raw_subscription_events wherever the later deliveries count too.
FROM raw_subscription_events UNION ALL SELECT * EXCLUDE (delivered_at) FROM event_deliveries

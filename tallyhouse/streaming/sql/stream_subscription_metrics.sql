WITH raw_subscription_events AS {events_received} FROM {mart_subscription_metrics}

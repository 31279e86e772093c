WITH raw_subscription_events AS {events_received} FROM {staged_events}

FROM {calendar_events} WHERE customer_id IS NOT NULL AND event_type IN ('signup', 'cancel')

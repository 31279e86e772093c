WITH raw_orders AS {orders_received}, raw_subscription_events AS {events_received}
FROM {fact_report}

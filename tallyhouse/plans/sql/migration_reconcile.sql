SELECT mart, month_start, measure, a.value AS value_a, b.value AS value_b,
       b.value - a.value AS diff,
       CASE WHEN b.mart IS NULL THEN 'only_a' WHEN a.mart IS NULL THEN 'only_b'
            WHEN abs(diff) > 0.01 OR (a.value IS NULL) != (b.value IS NULL) THEN 'differs'
            ELSE 'match' END AS status
FROM {mart_figures} a
FULL JOIN (
    WITH raw_orders AS {orders_received}, raw_subscription_events AS {events_received}
    FROM {mart_figures}
) b USING (mart, month_start, measure)

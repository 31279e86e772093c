SELECT relation, rebuild.status, rebuild.failed_controls, first_build.row_count AS rows_before,
       coalesce(rebuild.row_count, first_build.row_count) AS rows_after
FROM {build_outcome} first_build
JOIN (
    WITH raw_orders AS {orders_received}, raw_subscription_events AS {events_received}
    FROM {build_outcome}
) rebuild USING (relation)

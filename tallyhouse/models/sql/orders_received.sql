-- Stands in for raw_orders wherever the later deliveries count too.
FROM raw_orders UNION ALL SELECT * EXCLUDE (delivered_at) FROM order_deliveries

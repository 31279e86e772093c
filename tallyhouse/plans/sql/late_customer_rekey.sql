SELECT order_id, customer_id, order_date, if(valid_from IS NULL, 'open', 'resolved') AS status,
       valid_from AS resolved_at, v.geo_id AS customer_geo_id, acquisition_channel_id,
       (valid_from::DATE - order_date)::INT AS days_waiting
FROM {staged_orders}
ANTI JOIN raw_customers USING (customer_id)
LEFT JOIN {first_customer_versions} v USING (customer_id)
WHERE customer_id IS NOT NULL

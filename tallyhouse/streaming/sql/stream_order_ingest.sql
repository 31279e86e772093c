SELECT *, coalesce(customer_id IN (SELECT customer_id FROM raw_customers), false) AS customer_known
FROM {priced_orders}

SELECT o.order_id, strftime(date_day, '%Y%m%d')::INT AS date_id, v.customer_sk, customer_id,
       v.valid_from AS customer_valid_from, o.* EXCLUDE (order_id, customer_id, order_date)
FROM {priced_orders} o
LEFT JOIN {first_customer_versions} v USING (customer_id)
LEFT JOIN {calendar_days} ON order_date = date_day

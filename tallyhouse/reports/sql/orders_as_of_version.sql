SELECT order_id, o.customer_id, order_date, revenue, v.geo_id AS customer_geo_id,
       acquisition_channel_id, valid_from, valid_to
FROM {priced_orders} o
LEFT JOIN {customer_history} v
    ON o.customer_id = v.customer_id
    AND order_date >= valid_from AND order_date < coalesce(valid_to, 'infinity')

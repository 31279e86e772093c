SELECT DISTINCT * REPLACE (order_date::DATE AS order_date) FROM raw_orders

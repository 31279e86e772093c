WITH raw_orders AS {orders_received} FROM {revenue_gap}

WITH raw_orders AS {orders_received} FROM {staged_orders}

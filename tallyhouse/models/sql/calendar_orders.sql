SELECT o.*, month_start FROM {priced_orders} o JOIN {calendar_days} ON order_date = date_day

SELECT strftime(date_day, '%Y%m%d')::INT AS date_id, date_day,
       year(date_day)::INT AS year, quarter(date_day)::INT AS quarter,
       month(date_day)::INT AS month, strftime(date_day, '%V')::INT AS week,
       printf('FY%d-Q%d', year(date_day), quarter(date_day)) AS fiscal_period,
       count(order_date) AS order_lines
FROM {calendar_days} LEFT JOIN {staged_orders} ON order_date = date_day
GROUP BY date_day

SELECT DATE '2024-01-01' + n::INT AS date_day, date_trunc('month', date_day)::DATE AS month_start
FROM range(731) AS days(n)

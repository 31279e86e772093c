WITH points AS (
    SELECT date_diff('month', DATE '2024-01-01', month_start) AS t,
           ln(count(*) / day(last_day(month_start))) AS y, month(month_start) >= 11 AS is_peak
    FROM {calendar_orders} GROUP BY month_start
),
line AS (
    SELECT count(*) AS n, covar_pop(y, t) / nullif(var_pop(t), 0) AS b, avg(y) - b * avg(t) AS a
    FROM points WHERE NOT is_peak
)
SELECT n::INT AS months_fitted, exp(a) AS baseline_orders_per_day, exp(b) AS monthly_growth_factor,
       exp(12 * b) AS annual_growth_factor, exp(avg(y - a - b * t)) AS peak_uplift
FROM line LEFT JOIN points ON is_peak
GROUP BY n, a, b

WITH changes AS (SELECT event_date, sum(mrr_delta) AS change FROM {calendar_events} GROUP BY ALL),
balances AS (
    SELECT date_day, month_start, coalesce(sum(change), 0) AS balance
    FROM {calendar_days} LEFT JOIN changes ON event_date <= date_day
    GROUP BY ALL
)
SELECT month_start, avg(balance)::DECIMAL(28, 6)::DECIMAL(18, 2) AS recognized_revenue,
       arg_max(balance, date_day)::DECIMAL(18, 2) AS closing_mrr,
       closing_mrr - recognized_revenue AS gap
FROM balances
GROUP BY month_start

WITH lines AS {calendar_orders},
members AS (
    SELECT customer_id, month_start AS cohort_month
    FROM {staged_customers} JOIN {calendar_days} ON signup_date = date_day
),
entries AS (
    SELECT customer_id, month_start, coalesce(revenue, 0) - coalesce(cogs, 0) AS amount,
           false AS recurs
    FROM lines
    UNION ALL
    SELECT customer_id, month_start, mrr_delta, true FROM {calendar_events}
    UNION ALL
    SELECT (SELECT min(customer_id) FROM lines WHERE order_id = c.order_id), month_start,
           -cost_to_company, false
    FROM {calendar_claims} c
),
booked AS (
    SELECT cohort_month, greatest(cohort_month, month_start) AS since, amount, recurs
    FROM entries JOIN members USING (customer_id)
),
cells AS (
    SELECT s.cohort_month, datediff('month', s.cohort_month, month_start)::INT AS months_since,
           customers,
           coalesce(sum(amount) FILTER (recurs OR since = month_start), 0)::DECIMAL(18, 2)
               AS contribution
    FROM (SELECT cohort_month, count(*) AS customers FROM members GROUP BY ALL) s
    JOIN {calendar_months} ON month_start >= s.cohort_month
    LEFT JOIN booked ON booked.cohort_month = s.cohort_month AND since <= month_start
    GROUP BY ALL
)
SELECT *,
       (sum(contribution) OVER (PARTITION BY cohort_month ORDER BY months_since) / customers)
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS value_per_customer
FROM cells

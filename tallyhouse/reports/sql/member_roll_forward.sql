WITH states AS (
    SELECT *, lag(is_active) OVER (PARTITION BY customer_id ORDER BY month_start) AS was_active
    FROM {month_end_members}
)
SELECT month_start, count(*) FILTER (was_active) AS opening_members,
       count(*) FILTER (month_start = cohort_month) AS first_time,
       count(*) FILTER (is_active AND NOT was_active) AS returned,
       count(*) FILTER (NOT is_active AND was_active IS NOT FALSE) AS lost,
       count(*) FILTER (is_active) AS closing_members
FROM {calendar_months} LEFT JOIN states USING (month_start)
GROUP BY month_start
